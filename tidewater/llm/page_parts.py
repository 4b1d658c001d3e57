"""Labelled example pages from which the page model learns (all made up).

``data-part="main"`` starts the main text and ``data-part="rest"`` a part that
doesn't belong to it; what lies inside follows.  ``{long}`` and ``{short}``
stand for running text.
"""

_ITEMS = '<ul><li><a href="/a">{short}</a></li><li><a href="/b">{short}</a></li><li><a href="/c">{short}</a></li></ul>'
_HEAD = '<head data-part="rest"><meta charset="utf-8"><title>{short}</title><style>x</style><script>y</script></head>'

EXAMPLE_PAGES = [
    f'<html>{_HEAD}<body><nav data-part="rest">{_ITEMS}</nav><div class="ad" data-part="rest">{{short}}</div><article data-part="main"><h1>{{short}}</h1>'
    '<p>{long}</p><p>{short}</p><p>{long}</p></article><footer data-part="rest">{short}</footer></body></html>',
    f'<html>{_HEAD}<body><header data-part="rest"><h1>{{short}}</h1>{_ITEMS}</header><main><article data-part="main"><h1>{{short}}</h1><h2>{{short}}</h2>'
    '<p>{long}</p><blockquote><p>{short}</p></blockquote><aside class="related" data-part="rest"><h3>{short}</h3><p>{short}</p></aside><p>{long}</p></article>'
    '<section class="comments" id="comments" data-part="rest"><h2>{short}</h2><div class="comment"><p>{long}</p></div><div class="comment"><p>{short}</p></div>'
    '</section></main><footer data-part="rest"><p>{short}</p></footer></body></html>',
    f'<html>{_HEAD}<body><div id="wrapper" class="page container"><div class="menu navbar" data-part="rest">{_ITEMS}</div><div class="content" data-part="main">'
    '<h1>{short}</h1><div><p>{long}</p><p>{long}</p></div><ul><li>{short}</li><li>{short}</li></ul><table><tr><td>{short}</td><td>{short}</td></tr></table>'
    f'</div><div class="sidebar widget" data-part="rest"><h3>{{short}}</h3>{_ITEMS}<p>{{short}}</p></div><div class="footer" data-part="rest"><p>{{short}}</p></div></div></body></html>',
    f'<html>{_HEAD}<body><div class="cookie notice banner" role="dialog" data-part="rest"><p>{{short}}</p><button>{{short}}</button></div><main data-part="main"><h1>{{short}}</h1>'
    '<section><h2>{short}</h2><p>{long}</p></section><section><h2>{short}</h2><p>{long}</p><pre>{short}</pre></section></main>'
    '<form class="newsletter subscribe" data-part="rest"><label>{short}</label><p>{short}</p><select><option>{short}</option></select><textarea>{short}</textarea></form></body></html>',
    f'<html>{_HEAD}<body><div class="header masthead" data-part="rest"><p>{{short}}</p></div><div class="post entry" data-part="main"><h1>{{short}}</h1><p>{{long}}</p>'
    '<div class="advert ads sponsored promo" data-part="rest"><p>{short}</p></div><figure><figcaption>{short}</figcaption></figure><p>{long}</p><div class="share social" data-part="rest">'
    f'{_ITEMS}</div></div><div class="reply discussion" data-part="rest"><p>{{long}}</p><p>{{short}}</p></div><div class="copyright legal" data-part="rest">{{short}}</div></body></html>',
    f'<html>{_HEAD}<body><h1 data-part="main">{{short}}</h1><p data-part="main">{{long}}</p><p data-part="main">{{short}}</p><p data-part="main">{{long}}</p>'
    f'<div class="breadcrumb pagination tags" data-part="rest">{_ITEMS}</div><noscript data-part="rest">{{short}}</noscript></body></html>',
    f'<html>{_HEAD}<body><aside data-part="rest"><p>{{short}}</p>{_ITEMS}</aside><div class="alert popup modal consent gdpr" data-part="rest"><p>{{short}}</p></div>'
    '<article class="article story" data-part="main"><header><h1>{short}</h1><p>{short}</p></header><div class="body text"><p>{long}</p><p>{long}</p><p>{short}</p></div>'
    '<form data-part="rest"><p>{short}</p></form></article><div class="recommended more trending" data-part="rest"><h3>{short}</h3><p>{short}</p></div></body></html>',
]
