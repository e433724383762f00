"""Check each corpus query on a sample dataset against a Python reference or its invariants."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import split_words
from tests.llm.test_jaccard_join import brute_force_groups
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_quality import brute_force_metrics
from tests.llm.test_substring_dedup import brute_force_dedup
from yieldlab.llm import queries
from yieldlab.llm.jaccard_join import JoinSettings


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def pages(spark, small_dir):
    return queries.read_table(spark, small_dir, "pages").collect()


@pytest.fixture
def run(spark, small_dir):
    def run_query(query, columns):
        """Check the leading columns' names and types (bigint by default), then collect them."""
        result = query(spark, small_dir)
        expected = [(*column.split(":"), "bigint")[:2] for column in columns.split()]
        assert result.dtypes[: len(expected)] == expected
        return result.select(*dict(expected)).collect()

    return run_query


def test_url_verdicts(run, pages):
    rows = run(
        queries.url_verdicts,
        "page_id host:string path:string rule:string verdict:string",
    )
    assert len(rows) == len(pages)
    for row, page in zip(sorted(rows), sorted(pages)):
        host, path = re.search("://([^/?#]*)([^?#]*)|$", page.url or "").groups("")
        rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        }
        assert row[:4] == (
            page.page_id,
            host.lower(),
            path,
            max(rules, key=len, default=None),
        )
        assert row.verdict in ([rules[row.rule]] if rules else ["allow", "block"])


def test_archived_pages(run, pages):
    latest_id_by_html = {page.html or "": page.page_id for page in sorted(pages)}

    def expected_row(page):
        payload = (page.html or "").encode()
        original_id = latest_id_by_html[page.html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = (
            ("response", None)
            if original_id == page.page_id
            else ("revisit", original_id)
        )
        return page.page_id, len(payload), digest, *record

    columns = "page_id payload_bytes payload_digest:string record_type:string refers_to"
    assert_rows_equal(run(queries.archived_pages, columns), map(expected_row, pages))


def test_language_model_scores(run, docs):
    columns = "doc_id held_out:boolean n_tokens n_known train_tokens base_score:double score:double"
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs}
    model = ReferenceKatzModel(
        [text for doc_id, text in docs if not held_out[doc_id]], order=2
    )
    expected = [
        (
            doc_id,
            held_out[doc_id],
            n_tokens,
            n_known,
            model.followers[()].total(),
            base,
            score,
        )
        for doc_id, n_tokens, n_known, base, score in (model.row(*doc) for doc in docs)
    ]
    rows = run(queries.language_model_scores, columns)
    assert_rows_equal(rows, expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_contamination_report(spark, small_dir, run, docs):
    items = [
        item.text
        for item in queries.read_table(spark, small_dir, "benchmark").collect()
    ]
    expected = [
        (
            doc_id,
            any(item.casefold() in (text or "").casefold() for item in items if item),
        )
        for doc_id, text in docs
    ]
    assert_rows_equal(
        run(queries.contamination_report, "doc_id contaminated:boolean"), expected
    )


def test_shard_assignments(run, docs):
    columns = "doc_id size text_crc32 law:string shard:int slot grown_shard:int"
    rows = run(queries.shard_assignments, columns)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]
    assert_rows_equal([(row.shard, row.slot) for row in rows], expected_slots)
    assert all(row.grown_shard in (row.shard, 24) for row in rows)


def test_similarity_groups(run, docs):
    rows = run(queries.similarity_groups, "doc_id n_shingles component_id")
    assert_rows_equal(rows, brute_force_groups(docs, JoinSettings(3, 90)))


def test_quality_verdicts(run, docs):
    metrics = "n_words word_chars n_symbols n_dup_lines n_repeat_words"
    rows = run(
        queries.quality_verdicts, f"doc_id {metrics} base_failed:boolean kept:boolean"
    )
    expected = [(doc_id, *brute_force_metrics(text)) for doc_id, text in docs]
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert not any(row.base_failed and row.kept for row in rows)


def test_repeated_bytes(run, docs):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (
            key,
            len(data),
            len(data) - len(kept),
            len(spans),
            hashlib.sha256(bytes(kept)).hexdigest(),
        )
        for key, data, kept, spans in brute_force_dedup(encoded, 100, True)
    ]
    columns = "doc_id n_bytes n_removed n_spans kept_sha256:string"
    assert_rows_equal(run(queries.repeated_bytes, columns), expected)


def test_source_mix(run, docs):
    rows = run(queries.source_mix, "doc_id size source_size target:double taken")
    assert_rows_equal(
        [row[:2] for row in rows], [(key, len(split_words(text))) for key, text in docs]
    )
    sources = {(row.source_size, row.target) for row in rows}
    assert sum(target for _, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    for source in sources:
        group = [row for row in rows if (row.source_size, row.target) == source]
        assert abs(sum(row.taken for row in group) - source[1]) <= max(
            row.size for row in group
        )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_repeated_passages(run, docs):
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    expected = []
    for doc_id, words, kept_words, _ in brute_force_dedup(tokenized, 13, False):
        digest = hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        expected.append((doc_id, len(words), len(words) - len(kept_words), digest))
    columns = "doc_id n_words n_removed kept_sha256:string"
    assert_rows_equal(run(queries.repeated_passages, columns), expected)
