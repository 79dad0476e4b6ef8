"""Tests for the corpus jobs on sample and empty tables."""

import re
from html import unescape

import pytest

from terracelake.cli import build_parser
from terracelake.llm import jobs, sql
from terracelake.llm.__main__ import JOBS
from terracelake.llm.tables import read_corpus
from tests.comparing import assert_matches_sql
from tests.llm.making import write_corpus


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def blank_corpus(spark, tmp_path_factory) -> str:
    rows = {
        "documents": [(1, *[None] * 4)],
        "pages": [(1, None, None)],
        "benchmark": [(None, None)],
    }
    return write_corpus(
        spark, tmp_path_factory.mktemp("blank"), labels=[(1, None, 1)], **rows
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.duplicate_groups, sql.DUPLICATE_GROUPS_SQL),
        (jobs.benchmark_contamination, sql.CONTAMINATION_SQL),
        (jobs.archived_pages, sql.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, small_sample, job, statement):
    assert_matches_sql(job(spark, small_sample), statement, small_sample)


def test_page_texts_extracts_article_content(spark, small_sample):
    pages = jobs.page_texts(spark, small_sample).join(
        read_corpus(spark, small_sample, "pages"), "page_id"
    )
    for page in pages.collect():
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = [
            " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        ]
        assert (page.text, page.n_chars) == (
            "\n".join(filter(None, lines)),
            len(page.text),
        )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_handles_empty_tables_and_null_rows(spark, empty_corpus, blank_corpus, job):
    assert job(spark, empty_corpus).collect() == []
    assert len(job(spark, blank_corpus).collect()) == 1


def test_jobs_are_exposed_as_cli_commands():
    args = build_parser({job.__name__: job for job in JOBS}).parse_args(
        ["packed_sequences", "in", "--length", "64"]
    )
    assert (args.run, args.length) == (jobs.packed_sequences, 64)
