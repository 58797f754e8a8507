"""Tests for HTML main-text extraction. All pages are synthetic."""

import itertools
import random

import pytest

from feedwarden.llm import duckdb_sql
from feedwarden.llm.corpus import CORPUS_TABLES, read_table
from feedwarden.llm.html_extraction import (
    ContentModel,
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from feedwarden.llm.html_tokens import UNMARKED
from feedwarden.llm.queries import page_main_text
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import generate_text, with_clashing_columns, write_corpus

BODY = generate_text(random.Random(1), 40)
LINKS = "<div>" + "<div><a href='/a>b'>go there</a></div>" * 5 + "</div>"

# Maps input HTML to the expected main text.
CASES = {
    None: "",
    "": "",
    "just  text &amp; 1 < 2": "just text & 1 < 2",
    f"<nav>{BODY}</nav><footer>{BODY}": "",
    "<title>no</title><script>a='</p><p>no'</script><p>yes<!-- no --><style>no": "yes",
    "<P>un<B>clo</B>sed<p>a&nbsp;&#233;\n b<BR/>c</i></div>": "unclosed\na é b\nc",
    f"{LINKS}<div><h1>Top</h1><p>{BODY}<p>End.</div>{LINKS}<div>© us</div>": f"Top\n{BODY}\nEnd.",
    f"""<body class="has-sidebar"><header>{BODY}</header><div id=cookieBar class="cookie-note">
    {BODY}</div><main><article><header><h1>Top</h1></header><p>{BODY} <a href=x>link</a></p>
    <div class="ad">{BODY}</div><ul><li>one<li>two</ul><p hidden>no</p><form>{BODY}</form><p>End.
    </article><section id="comments"><article><p>{BODY * 3}</article></section><div><p>{BODY}</div>
    </main><aside>{BODY}</aside>""": f"Top\n{BODY} link\none\ntwo\nEnd.",
    f"<form><article><p>{BODY}</article><article><p>teaser</article></form>": BODY,
    f"<main><h1><a href=x>Top</a></h1><p>{BODY}</p>{LINKS}</main>": f"Top\n{BODY}",
    f"<div id=adSlot>{BODY}</div><div>{BODY}<br>End.</div>{LINKS}": f"{BODY}\nEnd.",
    "<p>first one</p>" + "<div></div>" * 9 + "<p>other one</p>": "first one",
    "<div><b>" * 20_000
    + f"<p>{BODY}</p>" * 5000
    + "<a x='" * 20_001: "\n".join([BODY] * 5000),
}


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        bounds = itertools.combinations_with_replacement(range(len(scores) + 1), 2)
        assert sum(scores[find_max_subarray(scores)]) == max(
            sum(scores[a:b]) for a, b in bounds
        )


@pytest.mark.parametrize("is_trained", [False, True])
def test_extracts_expected_main_text(spark, sample_dir, is_trained):
    labelled = label_by_markup(read_table(spark, sample_dir, "pages"))
    model = train_content_model(labelled) if is_trained else ContentModel()
    pages = make_df(spark, "page_id BIGINT, html STRING", [*enumerate(CASES)] * 2)
    result = extract_main_text(with_clashing_columns(pages, "text"), model)
    assert_rows(result.select("page_id", "text"), [*enumerate(CASES.values())] * 2)


def test_trained_model_handles_layout_where_default_weights_fail(spark):
    rng = random.Random(2)

    def make_page():
        paragraphs = [
            generate_text(rng, rng.randint(5, 60)) for _ in range(rng.randint(1, 6))
        ]
        teasers = "".join(f"<tr><td>{generate_text(rng, 25)}" for _ in range(3))
        return (
            f"<div><p>{'<p>'.join(paragraphs)}</div><table>{teasers}</table>",
            "\n".join(paragraphs),
        )

    labelled = [*(make_page() for _ in range(40)), (None, "x"), ("<p>x", None)]
    model = train_content_model(make_df(spark, "html STRING, text STRING", labelled))
    assert model.weight(UNMARKED, "p") > model.weight(UNMARKED, "td") > 0
    assert 0 > model.weight(UNMARKED, "<p>") > model.weight(UNMARKED, "<td>")

    held_out = make_df(
        spark, "html STRING, article STRING", [make_page() for _ in range(40)]
    )
    assert extract_main_text(held_out).where("text = article").count() == 0
    assert extract_main_text(held_out, model).where("text = article").count() == 40


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    extracted = page_main_text(spark, sample_dir)
    assert assert_matches_sql(extracted, sample_dir, duckdb_sql.ARTICLE_ELEMENT_TEXT)


def test_handles_empty_table_and_null_pages(spark, tmp_path):
    assert page_main_text(spark, write_corpus(tmp_path)).isEmpty()
    null_pages = make_df(spark, CORPUS_TABLES["pages"], [(None, None, None)])
    assert train_content_model(label_by_markup(null_pages)) == ContentModel()
