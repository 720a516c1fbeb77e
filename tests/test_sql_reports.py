"""Labelled-extract, frozen-forest and log-structure reports against DuckDB SQL."""

import pytest

from cardwatch.functions.forest import AmbiguousModelError
from cardwatch.plans import forest_reports as fr
from cardwatch.plans import labelled_reports as lb
from cardwatch.plans import log_reports as lr
from tests.compare import assert_same

CASES = [
    (lb.drop_incomplete_rows, lb.DROP_INCOMPLETE_ROWS_SQL),
    (lb.class_balance, lb.CLASS_BALANCE_SQL),
    (lb.feature_summary_stats, lb.FEATURE_SUMMARY_STATS_SQL),
    (lb.duplicate_training_records, lb.DUPLICATE_TRAINING_RECORDS_SQL),
    (lb.feature_correlation_matrix, lb.FEATURE_CORRELATION_MATRIX_SQL),
    (lb.amount_distribution_by_class, lb.AMOUNT_DISTRIBUTION_BY_CLASS_SQL),
    (fr.score_labelled_batch, fr.SCORE_LABELLED_BATCH_SQL),
    (fr.frozen_forest_auc, fr.FROZEN_FOREST_AUC_SQL),
    (fr.frozen_forest_confusion, fr.FROZEN_FOREST_CONFUSION_SQL),
    (fr.forest_structure_summary, fr.FOREST_STRUCTURE_SUMMARY_SQL),
    (fr.frozen_forest_feature_importance, fr.FROZEN_FOREST_FEATURE_IMPORTANCE_SQL),
    (lr.dedupe_retried_messages, lr.DEDUPE_RETRIED_MESSAGES_SQL),
    (lr.offset_gap_report, lr.OFFSET_GAP_REPORT_SQL),
    (lr.partition_throughput, lr.PARTITION_THROUGHPUT_SQL),
    (lr.top_terminals_by_volume, lr.TOP_TERMINALS_BY_VOLUME_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, tables, duck, query, sql):
    assert_same(query(spark, tables), duck, sql, rel=1e-9)


# The odd copy's forest repeats node ids with different contents; scoring refuses it.
SCORING = {fr.score_labelled_batch, fr.frozen_forest_auc, fr.frozen_forest_confusion}
ODD_CASES = [(q, s) for q, s in CASES if q not in SCORING]


@pytest.mark.parametrize("query, sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_tables, duck_odd, query, sql):
    assert_same(query(spark, odd_tables), duck_odd, sql, rel=1e-9)


@pytest.mark.parametrize("query", sorted(SCORING, key=lambda q: q.__name__), ids=lambda q: q.__name__)
def test_scoring_refuses_ambiguous_forest(spark, odd_tables, query):
    with pytest.raises(AmbiguousModelError):
        query(spark, odd_tables)


def test_too_deep_a_tree_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(fr, "MAX_TREE_DEPTH", 2)
    chain = lambda depth: [(0, 2 * i, 2 * i + 1, 2 * i + 2) for i in range(depth)] + [(0, 2 * i + 1, -1, -1) for i in range(depth)] + [(0, 2 * depth, -1, -1)]
    nodes = lambda depth: spark.createDataFrame(chain(depth), "treeID int, id int, left int, right int")
    assert max(r.depth for r in fr.node_depths(nodes(2)).collect()) == 2
    with pytest.raises(ValueError, match="deeper than 2"):
        fr.node_depths(nodes(3))
