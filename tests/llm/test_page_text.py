"""Tests for exact message passing and main-text extraction on unseen layouts. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gristline.llm import queries
from gristline.llm.page_text import (
    extract_main_text,
    fit_page_model,
    label_by_markup,
    sum_product,
)
from gristline.llm.page_tree import Forest
from gristline.llm.tables import read_corpus_table
from tests.llm.corpora import LONG_TEXT, sort_rows, prose, with_clashing_columns
from tests.support import table

ONE, TWO, NOISE = (" ".join(prose(seed, 40)) for seed in range(3))
LINKS = "".join(f"<li><a href='/{word}'>{word}</a>" for word in prose(4, 6))

LAYOUTS = {
    None: "",
    "": "",
    "<script>'<p>no</p>'</script><!-- <p>no</p> --><![bogus": "",
    f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice"><p>{NOISE}</div>
    <main><article><header><h1>A &amp; B&nbsp;&#233;</h1></header><p title="a>b">{ONE}<p>Sh<b>or</b>t.<br>Very
    <div class="ad">{NOISE}</div><ul><li>First<li>Second <a href=x>link</a></ul><form><p>{NOISE}</form>
    <p hidden>{NOISE}</p><p>End <span class="share">Share</span> here</p></article>
    <section id="comments"><article><p>{NOISE}</article></section></main>
    <aside><p>{NOISE}</aside><div>{NOISE}</div><footer>{NOISE}""": (
        f"A & B é\n{ONE}\nShort. Very\nFirst\nSecond link\nEnd here"
    ),
    f"<form><nav>{LINKS}</nav><main><table><tr><td>a<td>b<tr><td>c</table></main></form>": "a\nb\nc",
    f"<div><ul>{LINKS}</ul></div><div><p>{ONE}<p>Yes.<p>{TWO}</div><div><a href=x>Imprint</a></div>": (
        f"{ONE}\nYes.\n{TWO}"
    ),
    "<article>" + "<div>" * 5000 + ONE: ONE,
    "<article><p>" + LONG_TEXT.replace("\n", "<p>"): LONG_TEXT,
}


def pages(rows):
    return with_clashing_columns(table("page_id bigint, url string, html string", rows))


def test_marginals_match_brute_force_enumeration():
    forest = Forest(["<div>a<p>b</p><p>c</p></div>d", "<p>e"])
    n_nodes = len(forest.parent)
    has_parent = forest.parent >= 0
    potentials, couplings = np.random.default_rng(0).normal(0, 2, (2, n_nodes))
    labellings = np.array(list(itertools.product((0, 1), repeat=n_nodes)))
    matches_parent = (labellings == labellings[:, forest.parent]) & has_parent
    weights = np.exp(labellings @ potentials + matches_parent @ couplings)
    beliefs = sum_product(forest, potentials, couplings)
    assert beliefs.content == pytest.approx(weights @ labellings / weights.sum())
    assert beliefs.agreement == pytest.approx(weights @ matches_parent / weights.sum())
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()))


def test_handles_unseen_layouts_and_edge_case_rows(spark, tables):
    model = fit_page_model(
        label_by_markup(read_corpus_table(spark, tables.folder, "pages"))
    )
    rows = [(page_id, None, body) for page_id, body in enumerate(LAYOUTS)]
    rows += [rows[3], (None, "no id", "")]
    actual = (
        extract_main_text(pages(rows), model).select("page_id", "url", "text").collect()
    )
    assert sort_rows(actual) == sort_rows(
        (page_id, url, LAYOUTS[body]) for page_id, url, body in rows
    )


def test_training_labels_override_prior():
    def build_directory_page(seed):
        names = prose(seed, 12)
        return "<ul>" + "".join(
            f"<li><a href=x>{name}</a>" for name in names
        ) + f"</ul><p>{NOISE}", "\n".join(names)

    model = fit_page_model(
        table("html string, text string", map(build_directory_page, range(10, 30)))
    )
    body, text = build_directory_page(99)
    assert extract_main_text(pages([(1, "", body)]), model).first().text == text


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- ] & &# ; p li a div svg script x 99999999 = ' /".split()
            + [" "]
        )
    )
)
def test_parses_arbitrary_markup(parts):
    forest = Forest(["".join(parts)])
    assert len(forest.page_texts(forest.is_text)) == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages([]).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.page_main_texts(spark, str(tmp_path)).isEmpty()


def test_query_returns_article_text_for_every_page(tables):
    for row in (
        tables.run(queries.page_main_texts)
        .merge(tables.sql("FROM pages"), how="right")
        .itertuples()
    ):
        blocks = re.split(
            "<[^>]*>", row.html.partition("<article>")[2].partition("</article>")[0]
        )
        assert row.text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
