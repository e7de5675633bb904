"""Synthetic web pages in several layouts, each paired with its expected article text."""

import random

from tests.llm.support import generate_prose

# Markup styles: semantic elements, descriptive class names, obfuscated class names, or plain divs.
STYLES = ("semantic", "named", "opaque", "bare")
LAYOUTS = (
    "flat",
    "columns",
    "wrapped body",
    "sections",
    "table",
    "inner comments",
    "standfirst",
)

_ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside"}
_ELEMENTS |= {
    "story": "article",
    "content": "main",
    "comments": "section",
    "part": "section",
}


def page(style, layout, page_number):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(f"{style}/{layout}/{page_number}")
    expected_lines = []

    def generate_text(max_sentences=4):
        return generate_prose(rng.random(), rng.randint(1, max_sentences))

    def render_container(role, *children):
        tag = _ELEMENTS.get(role, "div") if style == "semantic" else "div"
        class_name = {"opaque": f"x{role[::-1]}", "bare": ""}.get(style, role)
        return f"<{tag}{f' class={class_name}' if class_name else ''}>{''.join(children)}</{tag}>"

    def render_links(texts):
        return "<ul>" + "".join(f"<li><a href=/>{text}</a>" for text in texts) + "</ul>"

    def render_block(tag, max_sentences=4):
        expected_lines.append(generate_text(max_sentences))
        first_word, rest = expected_lines[-1].split(" ", 1)
        return f"<{tag}>{rng.choice([first_word, f'<a href=/>{first_word}</a>'])}\n {rest}</{tag}>"

    def render_passage():
        renderers = [
            lambda: render_block("h2", 1) + render_block("p"),
            lambda: f"<ul>{render_block('li', 1)}{render_block('li', 1)}</ul>",
            lambda: f"<blockquote>{render_block('p')}</blockquote>",
            lambda: f"<table><tr>{render_block('td', 1)}{render_block('td', 1)}</table>",
            lambda: render_container("advert", f"<a href=/>{generate_text(1)}</a>"),
            *[lambda: render_block("p")] * 4,
        ]
        return render_block("p") + "".join(
            render() for render in rng.choices(renderers, k=rng.randrange(6))
        )

    comment_items = [
        render_container(
            "comment", f"<b>{generate_text(1)}</b><p>{generate_text(6)}</p>"
        )
        for _ in range(page_number % 5)
    ]
    form = "<form>Reply <input></form>" if layout in LAYOUTS[::2] else ""
    comments = render_container(
        "comments", "<h3>Readers say</h3>", *comment_items, form
    )
    title = render_block("h1", 1)
    if layout == "sections":
        article = render_container(
            "story",
            title,
            *(
                render_container("part", render_passage())
                for _ in range(rng.randint(1, 3))
            ),
        )
    elif layout == "standfirst":
        article = render_container(
            "story",
            render_container("top", title, render_block("p", 2)),
            render_container("text", render_passage(), render_passage()),
        )
    elif layout == "inner comments":
        article = render_container("story", title, render_passage(), comments)
        comments = ""
    else:
        article = render_container(
            "story",
            title,
            (
                render_container("text", render_passage())
                if "body" in layout
                else render_passage()
            ),
        )
    sidebar = render_container(
        "sidebar",
        f"<p>{generate_prose('about', 5)}</p>",
        render_links(generate_text(1) for _ in range(4)),
    )
    if layout == "flat":
        body = article + comments + sidebar
    elif layout == "table":
        body = f"<table><tr><td>{sidebar}<td>{article}{comments}</table>"
    else:
        body = render_container(
            "columns", render_container("content", article, comments), sidebar
        )
    header = (
        render_container("notice", generate_prose("cookies", 2))
        if page_number % 3
        else ""
    )
    header += render_container(
        "header",
        "The Daily Example",
        render_container("menu", render_links(["Home", "News", "About"])),
    )
    return header + body + render_container(
        "footer", f"<p>{generate_prose('imprint', 3)}</p>"
    ), "\n".join(expected_lines)
