"""Empty landing tables: every query returns no rows, lookups that a job depends on fail."""

import os

import pytest

from recordsmith.operators.lookups import EmptyLookupError
from recordsmith.plans import patents, stocks, text
from recordsmith.sources.tables import LANDING_SCHEMAS

QUERIES = [
    text.word_count, text.word_count_normalized, text.word_count_per_file, text.text_tokens,
    text.normalized_tokens, text.initial_letter_counts, text.word_count_by_initial_shard,
    text.word_count_hash_sharded, text.top_words, text.frequent_words_approx, text.merge_partial_counts,
    stocks.stock_load_validated, stocks.volume_by_symbol, stocks.heavy_volume_days, stocks.monthly_high,
    stocks.monthly_max_open_cents, stocks.heavy_day_counts, stocks.volume_rollup,
    stocks.volume_subtotal_report, stocks.approx_volume_quantiles,
    patents.patent_load_validated, patents.patents_per_year, patents.patents_per_year_country,
    patents.patent_class_pairs, patents.patent_class_names_or_null, patents.assignee_lookup,
    patents.assignee_patents, patents.patents_per_class_year, patents.patents_per_assignee,
    patents.approx_distinct_assignees,
    
    
    
]
# The department join fails on an empty lookup whatever its miss policy, as the lookup it uses does.
NEED_A_LOOKUP = [
                 patents.patent_class_lookup, patents.patent_class_names]


@pytest.fixture(scope="module")
def empty_tables(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in LANDING_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_in_empty_out(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0


def test_distinct_words_of_nothing_is_zero(spark, empty_tables):
    assert text.approx_distinct_words(spark, empty_tables).collect()[0][0] == 0


@pytest.mark.parametrize("query", NEED_A_LOOKUP, ids=lambda q: q.__name__)
def test_empty_lookup_fails(spark, empty_tables, query):
    with pytest.raises(EmptyLookupError):
        query(spark, empty_tables).collect()
