"""Hand-written HTML layouts that mimic common types of websites. All of them are synthetic.

In a layout, ``{T}`` is an article title or heading, ``{P}`` an article paragraph and ``{S}`` a short text block.
The lowercase placeholders produce the same kinds of text as boilerplate, and ``{m}`` is a list of links.
"""

import random
import re

from tests.llm.corpora import prose

_PAGE_TEMPLATE = "<html><body><header><a href='/'>{t}</a><nav>{m}</nav></header>%s<footer><p>{s}</p></footer></body></html>"

LAYOUTS = (
    {
        name: _PAGE_TEMPLATE % body
        for name, body in {
            "topic in the class": '<article class="post tag-legal"><h2>{T}</h2><p>{P}</p><p>{P}</p></article>',
            "headline before it": '<h1>{T}</h1><article class="post tag-search"><p>{P}</p><p>{P}</p><p>{P}</p></article>',
            **{
                f"section {slug}": f'<article><h1>{{T}}</h1><p>{{P}}</p><section id="{slug}"><h2>{{T}}</h2><p>{{P}}</p>'
                "</section><p>{P}</p></article>"
                for slug in ["side-effects", "binary-search", "discussion", "history"]
            },
            **{
                f"inline {name}": f'<article><h1>{{T}}</h1><p>{{P}}</p><{tag} class="{name}">{{s}}</{tag}>'
                f'<p>{{P}} <{tag} class="{name}">{{s}}</{tag}></p><p>{{P}}</p></article>'
                for tag, name in [
                    ("span", "ad"),
                    ("ins", "adsbygoogle"),
                    ("a", "sponsored"),
                ]
            },
            "unnamed comments": """<main><article><h1>{T}</h1><p>{P}</p><p>{P}</p></article><section><h2>{t}</h2>
            <div><b>{t}</b><p>{p}</p></div><div><b>{t}</b><p>{p}</p></div></section></main>""",
            "foreign comments": """<main><article><h1>{T}</h1><p>{P}</p><p>{P}</p></article>
            <div id="disqus_thread"><p>{p}</p><p>{p}</p><p>{p}</p></div></main>""",
            "hidden inline": """<article><h1>{T}</h1><p><span hidden><span>{t}</span>{t}</span>{P}
            <em style="display:none">{s}</em></p><p>{P}<i aria-hidden="true">{t}</i></p></article>""",
        }.items()
    }
    | {
        "meaningless names": """<div class="a1">{m}</div><div class="b2"><div class="c3"><h1>{T}</h1><p>{P}</p><p>{P}</p>
        <p>{P}</p></div><div class="d4"><h3>{t}</h3><p>{p}</p>{m}</div></div><div class="e5">{s}</div>""",
        "blog": """<body class="single-post postid-7"><div id="page" class="site">
        <a class="skip-link screen-reader-text">{t}
        </a><header id="masthead" class="site-header"><p class="site-title"><a>{t}</a></p><p>{s}</p></header>
        <div id="primary" class="content-area"><main id="main"><article id="post-7" class="post hentry category-social
        tag-cookies"><header class="entry-header"><h1 class="entry-title">{T}</h1></header><div class="entry-content">
        <p>{P}</p><h2>{T}</h2><p>{P}</p><div class="sharedaddy sd-sharing"><h3>{t}</h3>{m}</div></div></article>
        <nav class="post-navigation">{m}</nav><div id="comments" class="comments-area"><h2>{t}</h2><ol><li>
        <article class="comment-body"><footer><b>{t}</b></footer><div class="comment-content"><p>{p}</p></div></article>
        </ol></div></main></div><aside id="secondary"><section class="widget"><h2>{t}</h2><p>{p}</p>
        </section></aside>""",
        "manual": """<div class="related" role="navigation">{m}</div><div class="document"><div class="bodywrapper">
        <div class="body" role="main"><section id="http-cookies"><h1>{T}</h1><p>{P}</p><section id="cookie-objects">
        <h2>{T}</h2><p>{P}</p><div class="highlight"><pre>{S}</pre></div></section>
        <section id="search-path"><h2>{T}</h2>
        <p>{P}</p><dl><dt>{T}</dt><dd><p>{P}</p></dd></dl></section></section></div></div>
        <div class="sphinxsidebar" role="navigation"><h3>{t}</h3>{m}</div></div><div class="footer">{s}</div>""",
        "encyclopedia": """<div id="mw-head">{m}</div><div id="content" class="mw-body"><h1 id="firstHeading">{T}</h1>
        <div id="bodyContent"><div class="mw-parser-output"><p>{P}</p><h2><span id="Legal_status">{T}</span></h2>
        <p>{P}</p><h2><span id="Social_life">{T}</span></h2><p>{P}</p><ul><li>{S}</li><li>{S}</li></ul>
        <div role="navigation" class="navbox"><table><tr><td>{m}</td></tr></table></div></div></div></div>
        <div id="mw-panel">{m}{m}</div><div id="footer"><ul><li>{s}</li><li>{p}</li></ul></div>""",
        "paper": """<nav>{m}</nav><main><article><h1>{T}</h1><section id="abstract"><h2>{T}</h2><p>{P}</p></section>
        <section id="related-work"><h2>{T}</h2><p>{P}</p><p>{P}</p></section><section id="results">
        <h2>{T}</h2><p>{P}</p>
        <figure><img src="a.png"><figcaption>{S}</figcaption></figure></section><section id="discussion"><h2>{T}</h2>
        <p>{P}</p></section></article><aside><h2>{t}</h2><p>{p}</p></aside></main>""",
        "newspaper": """<div class="gdpr-wall"><p>{p}</p><button>{t}</button></div><div class="top"><a>{t}</a>{m}</div>
        <div class="layout"><div class="story"><h1 class="headline">{T}</h1><div class="story-body"><p>{P}</p>
        <div class="dfp-ad"><span>{t}</span></div><p>{P}</p><blockquote><p>{S}</p></blockquote><p>{P}</p></div></div>
        <div class="most-read"><h2>{t}</h2><div><a>{s}</a><p>{s}</p></div><div><a>{s}</a><p>{s}</p></div></div></div>
        <div class="bottom">{m}<p>{s}</p></div>""",
        "utility classes": """<div id="__next"><div class="flex px-4 text-sm">{m}</div><div class="mx-auto grid">
        <div class="col-span-2"><h1 class="text-3xl font-bold">{T}</h1><p class="mt-4 text-gray">{P}</p>
        <p class="mt-4 text-gray">{P}</p><p class="mt-4 text-gray">{P}</p></div><div class="col-span-1">
        <h2 class="text-lg">{t}</h2><p class="text-sm">{s}</p>{m}</div></div><div class="py-8 text-center">{s}</div>""",
        "old tables": """<body bgcolor=white><center><table><tr><td colspan=3><font size=6>{t}</font></td></tr><tr><td>{m}
        </td><td><h2>{T}</h2><font>{P}<br><br>{P}<br><br>{P}</font></td><td><b>{t}</b><br>{s}</td></tr></table>
        <small>{s}</small></center>""",
        "recipe": """<header><h1><a>{t}</a></h1>{m}</header><main><article class="recipe category-side-dishes"><h1>{T}</h1>
        <p>{P}</p><h2>{T}</h2><ul class="ingredients"><li>{T}<li>{T}<li>{T}<li>{T}</ul><h2>{T}</h2><ol><li>{S}<li>{P}
        <li>{S}</ol></article><div class="reviews"><h2>{t}</h2><div><p>{t}</p><p>{p}</p></div><div><p>{t}</p><p>{s}</p>
        </div></div></main>""",
        "sidebar first": """<div id="wrap"><div id="top"><a>{t}</a></div><div id="left"><h3>{t}</h3><p>{s}</p>{m}</div>
        <div id="right"><h1>{T}</h1><p>{P}</p><p>{P}</p></div><div id="end"><p>{s}</p></div></div>""",
        "teasers after it": """<nav>{m}</nav><main><article><h1>{T}</h1><p>{P}</p><p>{P}</p></article><section><h2>{t}</h2>
        <article><h3><a>{t}</a></h3><p>{p}</p></article><article><h3><a>{t}</a></h3><p>{p}</p></article></section>""",
        "short post, long thread": """<div class="menu">{m}</div><div class="post"><h1>{T}</h1><p>{P}</p></div>
        <div class="thread"><div><a>{t}</a><p>{p}</p><p>{p}</p></div><div><a>{t}</a><p>{p}</p></div>
        <div><a>{t}</a><p>{p}</p></div><div><a>{t}</a><p>{p}</p></div></div>""",
        "custom elements": """<app-root><app-bar>{m}</app-bar><app-page><h1>{T}</h1><p>{P}</p><p>{P}</p></app-page>
        <app-extras><p>{s}</p>{m}</app-extras></app-root>""",
        "roles": """<div role="banner"><h1>{t}</h1></div><div role="main"><h2>{T}</h2><p>{P}</p><p>{P}</p></div>
        <div role="complementary"><p>{p}</p></div><div role="contentinfo"><p>{p}</p></div>""",
        "sign-up within": """<nav>{m}</nav><article><h1>{T}</h1><p>{P}</p><div class="newsletter-signup"><h3>{t}</h3>
        <p>{s}</p><form><input><button>{t}</button></form></div><p>{P}</p><div class="related-posts">
        <h3>{t}</h3>{m}</div>
        </article>""",
        "card advert": """<nav>{m}</nav><article><h1>{T}</h1><p>{P}</p><a class="promo-card" href="/x"><div><h3>{t}</h3>
        <p>{s}</p></div></a><p>{P}</p></article>""",
        "code": """<nav>{m}</nav><article><h1>{T}</h1><p>{P}</p><pre><code>
        <span class="token comment">{S}</span></code></pre>
        <p>{P}</p><p><mark class="search-hit">{S}</mark></p></article>""",
        "blocks in boxes": """<div class="x9f">{m}</div><div class="k2a"><div class="q1"><h1>{T}</h1></div><div class="q2">
        <div><p>{P}</p></div><div><p>{P}</p></div><div><p>{P}</p></div></div></div><div class="z7">
        <p>{s}</p>{m}</div>""",
        "questions": """<header>{m}</header><main><h1>{T}</h1><p>{P}</p><details><summary>{T}</summary><p>{P}</p></details>
        <details><summary>{T}</summary><p>{P}</p></details></main><footer>{p}</footer>""",
        "table of data": """<div id="nav">{m}</div><div id="content"><h1>{T}</h1><p>{P}</p><table><thead><tr><th>{T}<th>{T}
        <tbody><tr><td>{T}<td>{S}<tr><td>{T}<td>{S}</table><p>{P}</p></div><div id="copyright">{s}</div>""",
        "about the author": """<div class="bar">{m}</div><div class="wrap no-sidebar"><article><h1>{T}</h1>
        <p>{P}</p><p>{P}</p>
        </article><div class="bio"><img src="a.png"><h4>{t}</h4><p>{p}</p></div></div>""",
        "comments within": """<nav>{m}</nav><article><h1>{T}</h1><p>{P}</p><p>{P}</p><section id="comments"><h2>{t}</h2>
        <p>{p}</p><p>{p}</p></section></article>""",
        "terse ids": """<div id="hd"><h1><a>{t}</a></h1>{m}</div><div id="bd"><div class="yui-b"><h2>{T}</h2><p>{P}</p>
        <p>{P}</p><h3>{T}</h3><p>{P}</p></div><div class="yui-c"><h4>{t}</h4><p>{p}</p></div></div><div id="ft">
        <p>{s}</p></div>""",
        "call-out": """<nav>{m}</nav><main><div class="container"><h1>{T}</h1><div class="rich"><p>{P}</p>
        <div class="callout note"><p>{S}</p></div><p>{P}</p></div><div class="tags">{m}</div></div></main>
        <footer>{m}</footer>""",
        "topics everywhere": """<header>{m}</header><article class="story category-advertising"><header><h1>{T}</h1>
        </header><section class="intro"><p>{P}</p></section><section id="social-media"><h2>{T}</h2><p>{P}</p>
        </section><section id="legal"><h2>{T}</h2><p>{P}</p></section><footer>{m}</footer></article>
        <div class="outbrain"><h3>{t}</h3>{m}</div>""",
        "cards": """<div class="topnav">{m}</div><div class="row"><div class="leftcolumn"><div class="card"><h2>{T}</h2>
        <p>{P}</p><p>{P}</p></div></div><div class="rightcolumn"><div class="card"><h2>{t}</h2><p>{s}</p></div>
        <div class="card"><h3>{t}</h3>{m}</div></div></div><div class="footer"><h2>{t}</h2></div>""",
        "consent wall": """<body class="modal-open"><div class="onetrust"><p>{p}</p><button>{t}</button></div><main>
        <h1>{T}</h1><p>{P}</p><figure><figcaption>{S}</figcaption></figure><p>{P}</p><div id="div-gpt-ad-123-0">
        <p>{s}</p></div><p>{P}</p></main><section><h2>{t}</h2><ul><li><p>{p}</p></li><li><p>{p}</p></li></ul>
        </section>""",
        "names in another language": """<div class="kopf">{m}</div><div class="inhalt"><h1>{T}</h1><p>{P}</p><ol>
        <li>{S}</li><li>{S}</li></ol><p>{P}</p></div><div class="kommentare"><h3>{t}</h3><div><span>{t}</span>
        <p>{p}</p></div></div><div class="fuss">{s}</div>""",
        "advert of unknown name": """<nav>{m}</nav><article><h1>{T}</h1><p>{P}</p><p>{P}</p><div class="werbung">
        <a>{s}</a></div><p>{P}</p></article><aside>{m}</aside>""",
        "title in a section": """<header><nav>{m}</nav></header><section class="hero"><h1>{T}</h1></section>
        <section class="body-copy"><p>{P}</p><p>{P}</p></section><section class="cta"><h2>{t}</h2><a>{t}</a></section>
        <footer>{s}</footer>""",
        "headings with ids": """<div class="bar">{m}</div><article><h1>{T}</h1><p>{P}</p><aside class="pull"><p>{s}</p>
        </aside><h2 id="comments-in-code">{T}</h2><p>{P}</p><h2 id="ads">{T}</h2><p>{P}</p></article>""",
        "bare": "<body><a href='/'>{t}</a> <a href='/up'>{t}</a><h1>{T}</h1><p>{P}<h2>{T}</h2><p>{P}<address>{s}</address>",
    }
)


def generate_page(layout, seed):
    """Fill a layout with random-length text and return the page HTML and its expected main text."""
    rng, main_texts = random.Random(seed), []

    def fill_placeholder(match):
        if match[1] == "m":
            links = (
                f"<li><a href=x>{prose(rng.random(), 2)}</a>"
                for _ in range(rng.randint(3, 7))
            )
            return f"<ul>{''.join(links)}</ul>"
        text = prose(
            rng.random(),
            rng.randint(*{"t": (1, 7), "s": (5, 16), "p": (25, 110)}[match[1].lower()]),
        )
        main_texts.extend([text] * match[1].isupper())
        return text

    return re.sub(r"\{(\w)\}", fill_placeholder, layout), "\n".join(main_texts)
