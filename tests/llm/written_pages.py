"""Pages written by hand in the ways that sites are usually built, with their main text. All names and texts are made up."""

_ONE = "The council met on Tuesday evening to discuss the new bridge across the river, which has been planned for years."
_TWO = "Residents welcomed the plan, but several asked how long the old crossing would stay closed during the works."
_THREE = "A decision is expected before the end of the month, the mayor said after the meeting."
_TEXT = f"{_ONE}\n\n{_TWO}\n\n{_THREE}"
_PS = f"<p>{_ONE}</p><p>{_TWO}</p><p>{_THREE}</p>"
_NAV = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li><li><a href="/about">About</a></li></ul>'
_SIDE = '<h3>Most popular</h3><ul><li><a href="/a">Ten quick dinners</a></li><li><a href="/b">Rain on Friday</a></li></ul>'
_TITLE = "New bridge planned"


def _page(body: str) -> str:
    return f'<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>News</title><style>p{{margin:0}}</style></head><body>{body}</body></html>'


PAGES = {
    "grid with a sidebar": (_page(
        f'<nav class="navbar navbar-light"><div class="container">{_NAV}</div></nav><div class="container"><div class="row"><div class="col-md-8">'
        f'<h1>{_TITLE}</h1>{_PS}</div><div class="col-md-4"><div class="sidebar">{_SIDE}</div></div></div></div>'
        '<footer class="footer"><p>© 2024 The Paper</p></footer>'), f"{_TITLE}\n\n{_TEXT}"),
    "share bar between paragraphs": (_page(
        f'<header><a href="/">The Paper</a></header><article><h1>{_TITLE}</h1><p>{_ONE}</p><div class="share-bar"><a href="#">Share</a> <a href="#">Tweet</a>'
        f'</div><p>{_TWO}</p><p>{_THREE}</p></article><footer>All rights reserved</footer>'), f"{_TITLE}\n\n{_TEXT}"),
    "plain divs": (_page(f"<div><div>{_ONE}</div><div>{_TWO}</div><div>{_THREE}</div></div>"), _TEXT),
    "plain divs below a menu": (_page(
        f'<div id="menu">{_NAV}</div><div id="content"><div>{_ONE}</div><div>{_TWO}</div><div>{_THREE}</div></div><div id="footer">Contact us</div>'), _TEXT),
    "linked paragraph": (_page(
        f'<nav>{_NAV}</nav><main><h1>{_TITLE}</h1><p>{_ONE}</p><p><a href="/report">Read the full report of the planning office here</a></p><p>{_TWO}</p></main>'),
        f"{_TITLE}\n\n{_ONE}\n\nRead the full report of the planning office here\n\n{_TWO}"),
    "cookie notice": (_page(
        f'<div class="cookie-banner" role="dialog"><p>We use cookies to improve your visit. By going on you accept them.</p><button>Accept</button></div>'
        f'<main><article><h1>{_TITLE}</h1>{_PS}</article></main>'), f"{_TITLE}\n\n{_TEXT}"),
    "roles": (_page(
        f'<div role="banner">The Paper</div><div role="navigation">{_NAV}</div><div role="main"><h1>{_TITLE}</h1>{_PS}</div>'
        f'<div role="complementary">{_SIDE}</div><div role="contentinfo"><p>© The Paper, Main Street 1</p></div>'), f"{_TITLE}\n\n{_TEXT}"),
    "blog post": (_page(
        f'<div id="page" class="site"><header id="masthead" class="site-header"><p class="site-title"><a href="/">My blog</a></p></header>'
        f'<div id="content" class="site-content"><main id="main" class="site-main"><article id="post-12" class="post-12 post type-post hentry">'
        f'<header class="entry-header"><h1 class="entry-title">{_TITLE}</h1></header><div class="entry-content">{_PS}</div></article>'
        '<div id="comments" class="comments-area"><ol class="comment-list"><li class="comment"><p>Nice post, thank you!</p></li></ol></div></main></div>'
        f'<aside id="secondary" class="widget-area"><section class="widget">{_SIDE}</section></aside>'
        '<footer id="colophon" class="site-footer">Proudly made by hand</footer></div>'), f"{_TITLE}\n\n{_TEXT}"),
    "table layout": (_page(
        f'<table width="100%"><tr><td class="menu">{_NAV}</td><td class="content"><h1>{_TITLE}</h1>{_PS}</td></tr></table>'), f"{_TITLE}\n\n{_TEXT}"),
    "advert inside the article": (_page(
        f'<article class="story"><h1>{_TITLE}</h1><p>{_ONE}</p><div class="ad-container"><p>Buy two shoes, get one free</p></div><p>{_TWO}</p><p>{_THREE}</p></article>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "newsletter form": (_page(
        f'<main><h1>{_TITLE}</h1><p>{_ONE}</p><form action="/subscribe" class="newsletter"><label>Get our newsletter</label><input type="email">'
        f'<button>Sign up</button></form><p>{_TWO}</p><p>{_THREE}</p></main>'), f"{_TITLE}\n\n{_TEXT}"),
    "nested wrappers": (_page(
        f'<div class="wrapper"><div class="inner"><div class="page-wrap"><div class="layout"><h1>{_TITLE}</h1><div>{_PS}</div></div></div></div></div>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "documentation": (_page(
        f'<nav class="sidebar-nav">{_NAV}</nav><div class="document"><div class="section" id="install"><h1>Install</h1><p>{_ONE}</p>'
        f'<pre>make all</pre><h2>Next steps</h2><ul><li>Read the guide</li><li>Run the tests</li></ul></div></div>'),
        f"Install\n\n{_ONE}\n\nmake all\n\nNext steps\n\nRead the guide\n\nRun the tests"),
    "quotation and figure": (_page(
        f'<article><h1>{_TITLE}</h1><figure><img src="b.jpg"><figcaption>The old bridge in spring</figcaption></figure><p>{_ONE}</p>'
        f'<blockquote>We have waited long enough.</blockquote><p>{_TWO}</p></article><aside>{_SIDE}</aside>'),
        f"{_TITLE}\n\nThe old bridge in spring\n\n{_ONE}\n\nWe have waited long enough.\n\n{_TWO}"),
    "related links below the text": (_page(
        f'<div class="main"><div class="article"><h1>{_TITLE}</h1>{_PS}</div><div class="related"><h3>Related stories</h3>{_NAV}</div></div>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "utility classes": (_page(
        f'<div class="flex p-4"><nav class="flex gap-2">{_NAV}</nav></div><div class="max-w-lg mx-auto"><h1 class="text-xl">{_TITLE}</h1>'
        f'<div class="mt-4">{_PS}</div></div><footer class="p-4">© 2024</footer>'), f"{_TITLE}\n\n{_TEXT}"),
    "hashed classes": (_page(
        f'<div id="root"><div class="css-1x2y"><header class="css-9a"><a href="/">Paper</a></header><main class="css-77b"><section class="css-0k"><h1>{_TITLE}</h1>{_PS}'
        f'</section></main><footer class="css-3c">{_NAV}</footer></div></div>'), f"{_TITLE}\n\n{_TEXT}"),
    "two sidebars": (_page(
        f'<div class="columns"><div class="left-sidebar">{_NAV}</div><div class="center"><h1>{_TITLE}</h1>{_PS}</div><div class="right-sidebar">{_SIDE}</div></div>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "sections of an article": (_page(
        f'<header><nav>{_NAV}</nav></header><article><header><h1>{_TITLE}</h1></header><section><h2>The plan</h2><p>{_ONE}</p></section>'
        f'<section><h2>The doubts</h2><p>{_TWO}</p></section></article>'), f"{_TITLE}\n\nThe plan\n\n{_ONE}\n\nThe doubts\n\n{_TWO}"),
    "only paragraphs": (_page(_PS), _TEXT),
    "heading and line breaks": (_page(f"<h1>{_TITLE}</h1>{_ONE}<br>{_TWO}"), f"{_TITLE}\n\n{_ONE} {_TWO}"),
    "breadcrumbs above the title": (_page(
        f'<main class="content"><ol class="breadcrumb"><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ol><h1>{_TITLE}</h1>{_PS}</main>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "reader comments in sections": (_page(
        f'<article><h1>{_TITLE}</h1>{_PS}</article><section class="comments"><h2>2 comments</h2><div class="comment"><p>I use the bridge every day and '
        'will miss it while it is closed.</p></div><div class="comment"><p>About time.</p></div></section>'), f"{_TITLE}\n\n{_TEXT}"),
    "social list in the article": (_page(
        f'<div class="post"><h2>{_TITLE}</h2><ul class="social-icons"><li><a href="#">Like</a></li><li><a href="#">Pin</a></li></ul><div class="post-body">{_PS}</div></div>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "recipe": (_page(
        f'<nav>{_NAV}</nav><div class="recipe"><h1>Lentil soup</h1><p>{_THREE}</p><h2>Ingredients</h2><ul><li>200 g lentils</li><li>1 onion</li></ul>'
        '<h2>Method</h2><ol><li>Chop the onion.</li><li>Boil everything for half an hour.</li></ol></div><footer>Cook more</footer>'),
        f"Lentil soup\n\n{_THREE}\n\nIngredients\n\n200 g lentils\n\n1 onion\n\nMethod\n\nChop the onion.\n\nBoil everything for half an hour."),
    "links inside text": (_page(
        f'<div class="container"><div class="content"><p>{_ONE} See <a href="/x">the map</a> and <a href="/y">the drawings</a>.</p><p>{_TWO}</p></div></div>'),
        f"{_ONE} See the map and the drawings.\n\n{_TWO}"),
    "alert above the page": (_page(
        f'<div class="alert alert-info">Our offices are closed on Monday.</div><div class="container"><div class="row"><div class="col-12"><h1>{_TITLE}</h1>{_PS}</div></div></div>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "footer columns": (_page(
        f'<main><h1>{_TITLE}</h1>{_PS}</main><footer><div class="row"><div class="col"><h4>Company</h4>{_NAV}</div><div class="col"><p>Main Street 1</p></div></div></footer>'),
        f"{_TITLE}\n\n{_TEXT}"),
    "one long paragraph": (_page(f'<div class="top"><a href="/">Start</a> <a href="/b">Back</a></div><div class="text"><p>{" ".join([_ONE, _TWO, _THREE] * 4)}</p></div>'),
                           " ".join([_ONE, _TWO, _THREE] * 4)),
    "author box": (_page(
        f'<article class="article"><h1>{_TITLE}</h1><div class="article-body">{_PS}</div><div class="author-box"><p>Ann Example writes about towns.</p></div></article>'),
        f"{_TITLE}\n\n{_TEXT}"),
}
