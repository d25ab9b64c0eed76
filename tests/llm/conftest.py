import re

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PROSE = "the quick brown fox jumps over a lazy dog and then runs back to its den near the old mill by the river"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with every odd case: null and empty texts, blank ones,
    repeated rows, ties, a very long text, a null source and clashing extra columns."""
    texts = {
        0: None, 1: "", 2: " \n\t ", 3: "one", 4: PROSE, 5: PROSE, 6: PROSE.upper(), 7: PROSE + " again",
        8: " ".join(f"w{i}" for i in range(60_000)), 9: "a\n" + PROSE + "\nb", 10: "\n".join([PROSE] * 3), 11: "ß " * 40,
    }
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, len(text or ""), i, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows + rows[4:5], SCHEMA + ", size bigint, batch string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    """Five-word shingles by the plain rule."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()
