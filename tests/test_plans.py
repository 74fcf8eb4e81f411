"""Physical plans: no Python in the tokenizer, pushed filters, bounded top-k."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from termweave.plans import corpus


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_tokenizer_runs_in_the_jvm(spark, sf001):
    text = plan_text(corpus.term_frequencies(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text
    assert "Generate" in text


def test_top_n_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(corpus.top_n_terms(spark, sf001, 10))


def test_per_folder_top_n_limits_each_task_before_the_shuffle(spark, sf001):
    text = plan_text(corpus.top_n_terms_per_folder(spark, sf001, 5))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_totals_combine_map_side_before_shuffling(spark, sf001):
    text = plan_text(corpus.term_frequencies(spark, sf001))
    assert "partial_count" in text
    assert text.index("partial_count") > text.index("Exchange")
