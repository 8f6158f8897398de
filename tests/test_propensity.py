import pytest

from sparkyard.plans import churn
from tests.conftest import data_dir
from tests.oracle import duckdb_rows


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(1 for x in ranked[i:j] if x[1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_out_of_fold_scores_accept(spark, sf):
    d = data_dir(sf)
    got = {r.individual_id: r.churn_score for r in churn.churn_propensity(spark, d).collect()}
    _, labels = duckdb_rows("SELECT DISTINCT individual_id, churn FROM autoinsurance_churn "
                            "WHERE churn IS NOT NULL", d)
    truth = dict(labels)
    assert set(got) == set(truth)
    assert all(0 <= s <= 1 for s in got.values())
    ids = sorted(truth)
    scores, ys = [got[i] for i in ids], [truth[i] for i in ids]
    assert sum(ys) >= 200
    assert _auc(scores, ys) >= 0.65
    assert abs(sum(scores) / len(scores) - sum(ys) / len(ys)) <= 0.03
