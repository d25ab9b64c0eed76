"""Pages that teach the main-text model, written for this purpose.

``main="1"`` marks what a reader came for, ``main="0"`` everything around it;
elements inside take over the mark of the one that holds them.
"""

_LONG = "The committee met on Tuesday and agreed, after a long debate, to rebuild the old bridge over the river. "
_TALK = "I crossed that bridge every day when I was young, and nobody ever asked me what I thought about it. "
_NOTE = "The ferry runs again from Monday, said the harbour office, but only as long as the water stays low enough for it. "
_LINKS = '<li><a href="/a">Home</a></li><li><a href="/b">World</a></li><li><a href="/c">Sports</a></li>'

_BODIES = [
    f"""<body main="0"><nav><ul>{_LINKS}</ul></nav><div class="ad">Nice shoes, half the price.</div>
    <article main="1"><h1>A new bridge</h1><p>{_LONG * 3}</p><p>Work starts soon.</p><p>{_LONG}</p></article>
    <footer>&copy; example.org. All rights reserved. {_LONG}</footer></body>""",
    f"""<body main="0"><header class="site-header"><div class="logo">The Daily</div><ul class="menu">{_LINKS}</ul></header>
    <div class="cookie-notice"><p>We use cookies to improve this site. By staying here you accept them.</p></div>
    <main main="1"><h1>River news</h1><p>{_LONG * 2}</p><h2>What it costs</h2><p>{_LONG}</p>
    <ul><li>Steel and stone</li><li>Two years of work by forty people</li></ul><blockquote><p>{_TALK}</p></blockquote></main>
    <aside class="sidebar"><h3>Most read</h3><ul>{_LINKS}</ul><p>{_LONG}</p></aside>
    <section class="comments" id="comments"><h3>3 comments</h3><div class="comment"><p>{_TALK * 2}</p></div>
    <div class="comment"><p>Well said.</p></div></section><footer class="footer"><p>Imprint and privacy</p></footer></body>""",
    f"""<body main="0"><div id="header"><h2>My journal</h2></div><div id="nav" class="navbar">{_LINKS}</div>
    <div id="content" class="post" main="1"><h1>A walk by the river</h1><div class="entry-content"><p>{_LONG}</p><p>It rained.</p>
    <p>{_LONG * 4}</p><table><tr><td>Length</td><td>120 metres</td></tr></table><pre>north bank - south bank</pre></div></div>
    <form class="newsletter subscribe"><p>Get our letter every week.</p><label>Your address</label><button>Sign up</button></form>
    <div id="disqus_thread" class="comment-list responses"><ol><li><p>{_TALK}</p></li><li><p>{_TALK * 3}</p></li></ol></div>
    <div id="footer" class="copyright"><p>Written with care since 2009.</p></div></body>""",
    f"""<body main="0"><div class="banner advertisement sponsored"><p>{_LONG}</p></div><div class="breadcrumb"><a href="/">Home</a></div>
    <div class="wrapper"><div class="article-body story" main="1"><h1>Bridge closed</h1><p>{_LONG}</p><p>{_LONG * 2}</p>
    <figure><figcaption>The bridge in May.</figcaption></figure><p>No date is set.</p></div>
    <div class="related recommended"><h4>Read next</h4><p><a href="/x">{_LONG}</a></p></div>
    <div class="share social"><p>Tell your friends</p></div></div>
    <div class="popup modal consent notice" role="dialog"><p>Please accept our terms before you go on reading this site.</p></div></body>""",
    f"""<body main="0"><div role="banner"><p>Town paper</p></div><div role="navigation"><ul>{_LINKS}</ul></div>
    <div role="main" main="1"><section><h2>Short notes</h2><p>{_LONG}</p></section><section><h2>Weather</h2><p>Dry.</p></section>
    <dl><dt>Wind</dt><dd>From the west, then turning north</dd></dl></div>
    <div role="complementary" class="widget promo"><p>{_TALK}</p></div><div role="contentinfo"><p>Contact us</p></div>
    <form role="search"><p>Search</p></form></body>""",
    f"""<body main="0"><header><h1>The Daily</h1><p>News from the river since 1901, every day but Sunday.</p></header>
    <article main="1"><header><h1>Bridge opens</h1><p>By our reporter</p></header><div><p>{_LONG * 2}</p><div>{_LONG}</div></div>
    <section main="0" class="comments"><h2>Comments</h2><article class="comment"><p>{_TALK * 2}</p></article></section>
    <aside main="0"><p>{_LONG}</p></aside><div main="0" class="ads ad-slot"><p>Buy now.</p></div>
    <form main="0"><p>Write a comment</p></form><footer main="0"><p>Filed under rivers</p></footer></article>
    <footer><div><p>{_LONG}</p></div></footer></body>""",
    f"""<body main="0"><nav><ul>{_LINKS}</ul></nav><div class="ads">{_LONG}</div><article main="1"><h1>No news.</h1>
    <p>No news today.</p></article><footer><p>{_LONG}</p></footer></body>""",
    f"""<body main="0"><div class="advert">{_TALK}</div><article main="1"><p>Closed.</p></article><footer>{_TALK}</footer></body>""",
    f"""<body main="0"><nav>{_LINKS}</nav><main main="1"><h1>Closed</h1></main><aside>{_LONG}</aside><footer>{_LONG}</footer></body>""",
    f"""<body><div main="1"><p>{_LONG * 2}</p><p>{_LONG}</p><p>The end.</p></div></body>""",
    f"""<body main="1"><h1>Notes</h1><p>{_LONG}</p><p>{_LONG * 2}</p></body>""",
    # Pages without telling names: plain div, table cells, and lines set apart by br.
    f"""<body main="0"><div main="1"><p>{_LONG * 2}</p><p>{_NOTE}</p></div></body>""",
    f"""<body main="0"><div main="1"><h1>Ferry</h1><p>{_NOTE}</p></div></body>""",
    f"""<body main="0"><div main="1">{_LONG}<br>{_NOTE}<br><br>{_LONG * 2}</div></body>""",
    f"""<body main="0"><div><div><a href="/a">Home</a> <a href="/b">World</a></div><div main="1"><h2>Ferry</h2>{_NOTE}<br>{_LONG}</div>
    <div>&copy; 2009</div></div></body>""",
    f"""<body main="0"><div><ul>{_LINKS}</ul></div><div main="1"><p>{_NOTE * 2}</p><p>It is free.</p><p>{_LONG}</p></div>
    <div><a href="/c">Contact</a></div></body>""",
    f"""<body main="0"><table><tr><td><a href="/a">Home</a><br><a href="/b">World</a></td><td main="1"><p>{_NOTE}</p><p>{_LONG * 2}</p></td>
    </tr><tr><td>&copy; 2009</td></tr></table></body>""",
    f"""<body main="0"><table><tr><td><a href="/a">Home</a></td></tr><tr><td main="1">{_LONG}<br>{_NOTE * 2}</td></tr></table></body>""",
    f"""<body main="0"><div main="1">{_NOTE * 3}<br>{_LONG * 4}</div></body>""",
    f"""<body main="0"><div><a href="/a">Home</a> <a href="/b">World</a></div><div main="1">{_NOTE}<br><br>{_NOTE}</div></body>""",
    f"""<body main="0"><h2>The Daily</h2><p>News</p><div main="1"><h1>Ferry</h1><p>{_NOTE}</p></div><div>Imprint</div></body>""",
]

_BODIES += [
    f"""<body main="0"><div><a href="/a">Home</a></div><div main="1">{text}</div><div><a href="/b">Next</a></div></body>"""
    for text in (_NOTE * 2, f"{_NOTE}<br>{_NOTE}", _LONG * 2, f"{_LONG}<br><br>{_NOTE}")
]

_BODIES += [
    f"""<body main="0"><header><h1>The Daily</h1></header><div class="cookies">Please accept our cookies</div>
    <article main="1"><h1>Ferry</h1><p>It runs again.</p><ul><li>Monday</li><li>Friday</li></ul></article><footer>Imprint</footer></body>""",
    f"""<body main="0"><header><h1>The Daily</h1></header><main main="1"><h2>Ferry</h2><p>{_NOTE}</p></main><div>Copyright 2009</div></body>""",
    f"""<body main="0"><div>The Daily</div><div main="1"><h1>Ferry</h1>{_NOTE}<br>{_NOTE}</div><div>Copyright 2009</div></body>""",
]

PAGES = [f"<html>{body}</html>" for body in _BODIES] + [
    f"""<html><header>The Daily</header><article main="1"><h1>Ferry</h1><p>{_NOTE}</p></article></html>""",
]
