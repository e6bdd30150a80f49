"""Made-up pages in common layouts, labelled for training the page model.

``data-label`` marks an element and all inside it as "main" (the article) or
"rest", until an element inside says otherwise.
"""

_LONG = "The river rose again in the night, and by morning the lower road was under water from the mill to the bridge. "
_P = f'<p>{_LONG * 3}</p><p>{_LONG}</p><p>It fell again by noon.</p><p>{_LONG * 2}</p>'
_RICH = (
    f'<h1>Water on the lower road</h1><p>{_LONG}<a href="/mill">the mill</a></p><h2>What comes next</h2><p>{_LONG * 2}</p>'
    f"<ul><li>Keep sandbags at hand.</li><li>{_LONG}</li></ul><blockquote>{_LONG}</blockquote><h3>Help</h3>"
    "<table><tr><th>Day</th><td>Level</td></tr><tr><td>Monday</td><td>Two metres</td></tr></table>"
    f"<pre>level = 2</pre><figure><figcaption>The bridge at noon.</figcaption></figure><p>{_LONG}</p><p>Short end.</p>"
)
_MENU = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("home", "news", "sport", "weather", "contact"))
_COMMENTS = "".join(f"<div><p>{x}</p><p>{_LONG}</p></div>" for x in ("Ann wrote", "Ben wrote", "Cleo wrote"))
_ASIDE = f'<h3>Most read</h3><ul>{_MENU}</ul><p>{_LONG}</p>'
_NOTICE = f"<p>We use cookies. {_LONG}</p><button>Accept</button>"
_FORM = '<form><label>Your address</label><p>Get our letter each week.</p><input name="m"><button>Send</button></form>'
_FOOT = f"&copy; The Mill Post &middot; {_LONG}"

LABELLED_PAGES = (
    f'<html><head><title>x</title></head><body><nav><ul>{_MENU}</ul></nav><div class="ad">{_LONG}</div>'
    f'<article data-label="main"><h1>Water on the lower road</h1>{_P}</article><footer>{_FOOT}</footer></body></html>',
    f'<body><header><h1>The Mill Post</h1><nav><ul>{_MENU}</ul></nav></header><main data-label="main"><article>{_RICH}'
    f'<aside data-label="rest">{_ASIDE}</aside></article></main><aside>{_ASIDE}</aside><footer><p>{_FOOT}</p></footer></body>',
    f'<body><div id="header"><p>The Mill Post</p></div><div class="menu"><ul>{_MENU}</ul></div><div class="cookie-notice">{_NOTICE}</div>'
    f'<div class="content" data-label="main">{_RICH}<div class="share" data-label="rest"><p>Share this</p></div></div>'
    f'<div class="sidebar">{_ASIDE}</div><div id="comments"><h3>Comments</h3>{_COMMENTS}</div><div class="footer">{_FOOT}</div></body>',
    f'<body><div class="breadcrumb"><a href="/">home</a></div><article data-label="main"><header><h1>Water</h1></header>{_P}'
    f'<div class="advert" data-label="rest">{_LONG}</div><p>{_LONG}</p><section class="comments" data-label="rest"><h2>Comments</h2>{_COMMENTS}</section>'
    f'<footer data-label="rest"><p>Filed under water</p></footer></article>{_FORM}<footer>{_FOOT}</footer></body>',
    f'<body><table class="navigation"><tr><td><a href="/">home</a></td></tr></table><div id="main" data-label="main"><div><h2>Water</h2>{_P}</div>'
    f'<div class="newsletter" data-label="rest">{_FORM}</div><div><p>{_LONG * 2}</p></div></div><div class="related">{_ASIDE}</div>'
    f'<div class="banner">{_LONG}</div><div class="legal"><p>{_FOOT}</p></div></body>',
    f'<body><nav>{_MENU}</nav><section data-label="main"><h1>Water</h1><section>{_P}</section><section>{_RICH}</section></section>'
    f'<section class="comments"><ul><li><p>{_LONG}</p></li><li><p>So true.</p></li></ul></section><dialog>{_NOTICE}</dialog></body>',
    f'<body><div class="ads"><p>{_LONG}</p></div><div data-label="main"><h1>Water</h1>{_P}</div><div class="popup">{_NOTICE}</div><footer>{_FOOT}</footer></body>',
)
