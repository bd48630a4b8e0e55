"""Made-up labelled pages that train a first model of where a page's main text is.

In the HTML, `data-main="1"` starts main text and `data-main="0"` ends it for what lies inside.
The text is random words; the pages copy common ways to build a page, not any real site.
"""

from __future__ import annotations

import random

from stakelake.llm.secret_examples import WORDS


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    pick = rng.choice
    words = lambda low, high: " ".join(rng.choices(WORDS, k=rng.randint(low, high)))
    sentence = lambda: words(3, 18).capitalize() + pick(".....?!")
    prose = lambda low=1, high=6: " ".join(sentence() for _ in range(rng.randint(low, high)))
    link = lambda: f'<a href="/{pick(WORDS)}">{words(1, 4)}</a>'
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(3, 9))) + "</ul>"
    named = lambda tag, names, inner: f'<{tag} {pick(["class", "id"])}="{pick(names.split())}">{inner}</{tag}>'
    either = lambda tag, names, inner: f"<{tag}>{inner}</{tag}>" if rng.random() < 0.7 else named("div", names, inner)

    apart = lambda element: element.replace(">", ' data-main="0">', 1)
    field = lambda: f"<label>{words(1, 3)}</label>"
    form = lambda: f"<form>{pick(['', f'<p>{prose()}</p>', f'<h3>{words(1, 4)}</h3><p>{sentence()}</p>'])}{field()}<button>{words(1, 2)}</button></form>"
    heading = lambda: f"<h{(n := pick('234'))}>{words(1, 3)}</h{n}>"
    own = lambda: pick([f"<p>{prose()}</p>", prose()])
    reader = lambda: pick([named(pick(["div", "li", "article"]), "comment comment-body reply", own()), f"<div>{own()}</div>", f"<p>{prose()}</p>"])
    comments = lambda: named(
        pick(["div", "section"]), "comments comment-list discussion respond replies", heading() + "".join(reader() for _ in range(rng.randint(1, 6)))
    )

    def body() -> str:
        kinds = [
            lambda: f"<p>{prose()}</p>",
            lambda: f"<p>{prose()}</p>",
            lambda: f"<p>{sentence()}</p>",
            lambda: f"<p>{words(1, 2).capitalize()}.</p>",
            lambda: f"<p>{prose(1, 2)} {link()} {prose(1, 2)}</p>",
            lambda: f"<div>{prose()}</div>",
            lambda: f"<h2>{words(2, 7)}</h2>",
            lambda: f"<h3>{words(1, 5)}</h3>",
            lambda: f"<blockquote><p>{prose()}</p></blockquote>",
            lambda: "<ul>" + "".join(f"<li>{words(2, 12)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>",
            lambda: f"<pre>{words(4, 20)}</pre>",
            lambda: f"<figure><figcaption>{words(3, 9)}</figcaption></figure>",
            lambda: "<table>" + "".join(f"<tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr>" for _ in range(3)) + "</table>",
            lambda: "<ul>" + "".join(f"<li>{pick([link(), words(2, 9), f'{words(1, 5)} {link()}'])}</li>" for _ in range(rng.randint(2, 5))) + "</ul>",
            lambda: apart(named("div", "ad ads advert sponsored promo", prose())),
            lambda: apart(form()),
            lambda: apart(comments()),
        ]
        weights = [6, 6, 4, 2, 3, 1, 2, 1, 1, 1, 1, 1, 1, 2, 1, 1, 0.5]
        return f"<h1>{words(2, 9)}</h1>" + "".join(part() for part in rng.choices(kinds, weights, k=rng.randint(1, 14)))

    def page() -> str:
        before = [
            either("header", "header masthead top-bar banner", words(1, 5) + pick(["", links(), prose()])),
            either("nav", "nav menu navbar breadcrumb", links()),
            named("div", "ad ads advert sponsored banner-ad promo", prose()),
            named("div", "cookie-notice consent notice newsletter-popup gdpr", f"<p>{prose()}</p><button>{words(1, 2)}</button>"),
            form(),
        ]
        after = [
            either("aside", "sidebar side widget related", heading() + pick([links(), f"<p>{prose()}</p>"])),
            comments(),
            named("div", "share social tags related-posts", links()),
            before[2],
        ]
        tag = pick(['article data-main="1"'] * 5 + ['main data-main="1"', 'div class="content" data-main="1"', 'div id="main" data-main="1"', 'div class="post-body entry" data-main="1"'])
        main = f"<{tag}>{body()}</{tag.split()[0]}>"
        if rng.random() < 0.2:
            main = f"<main>{main}</main>"
        foot = either("footer", "footer copyright bottom legal", f"&copy; {words(1, 3)} {pick(['', prose(), prose(), links()])}")
        some = lambda parts: "".join(x for x in parts if rng.random() < 0.5)
        if rng.random() < 0.15:  # a plain page: the text lies in the body itself
            others = "".join(map(apart, [x for x in [*before, *after, foot] if rng.random() < 0.15]))
            return f'<html><body data-main="1">{body()}{others}</body></html>'
        return f"<html><body>{some(before)}{main}{some(after)}{foot}</body></html>"

    return [page() for _ in range(count)]
