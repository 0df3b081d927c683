"""Metric formulas on hand-worked matrices (values worked out by hand from the definitions)."""

import math

import pytest

from classwatch.plans import batch
from tests.util import ROLLUP_SCHEMA, WORKED, by_key, rollup_rows, write_table

MATRICES = [
    WORKED,  # 0
    '{"1":{"1":5}}',  # 1: one class
    '{"1":{"2":3}}',  # 2: square but misaligned
    None,  # 3
    "",  # 4
    "{}",  # 5
    '{"1": {"1": 5}',  # 6: truncated
    '{"1":{"1":3.0}}',  # 7: decimal count
    '{"1":{"1":-1}}',  # 8: negative count, unusable
    '{"1":{"1":1.5}}',  # 9: fractional count, unusable
    '{"1":{"1":"5"}}',  # 10: count as text, unusable
    '{"1":{"1":2.0,"2":0.0},"2":{"1":0.0,"2":0.0}}',  # 11: zero cells written out
]


@pytest.fixture()
def rollups(spark, tables_dir):
    write_table(spark, tables_dir, "rollup_messages", rollup_rows(MATRICES), ROLLUP_SCHEMA)
    return tables_dir


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_class_counts_worked_matrix(spark, rollups):
    rows = by_key(batch.class_counts(spark, rollups).collect(), "msg_offset", "class_label")
    r1 = rows[(0, "1")]
    assert (r1.TP, r1.FN, r1.FP, r1.TN, r1.P, r1.N, r1.TOP, r1.TON, r1.POP) == (5, 1, 2, 8, 6, 10, 7, 9, 16)
    r3 = rows[(0, "3")]
    assert (r3.TP, r3.FN, r3.FP, r3.TN) == (4, 0, 1, 11)
    # laws: TP+FN+FP+TN = POP, margins sum to POP
    for r in rows.values():
        assert r.TP + r.FN + r.FP + r.TN == r.POP
    # unusable or empty matrices give no rows; zero cells keep their classes
    offsets = {k[0] for k in rows}
    assert offsets == {0, 1, 2, 7, 11}
    assert rows[(7, "1")].TP == 3
    assert {k[1] for k in rows if k[0] == 11} == {"1", "2"}
    assert rows[(11, "2")].P == 0


def test_default_metrics_worked_matrix(spark, rollups):
    acc = by_key(batch.metric_acc(spark, rollups).collect(), "msg_offset", "class_label")
    g = by_key(batch.metric_g(spark, rollups).collect(), "msg_offset", "class_label")
    dp = by_key(batch.metric_dp(spark, rollups).collect(), "msg_offset", "class_label")
    cen = by_key(batch.metric_cen(spark, rollups).collect(), "msg_offset", "class_label")
    expected = {
        "1": (0.8125, 0.771517, 0.717295, 0.350051),
        "2": (0.75, 0.612372, 0.526101, 0.564386),
        "3": (0.9375, 0.894427, None, 0.176107),
    }
    for c, (a, gg, d, ce) in expected.items():
        assert approx(acc[(0, c)].ACC, a)
        assert approx(g[(0, c)].G, gg)
        assert approx(dp[(0, c)].DP, d)
        assert approx(cen[(0, c)].CEN, ce)
    # one class: ACC 1, G 1, DP null, CEN 0, no phantom class
    assert [k for k in acc if k[0] == 1] == [(1, "1")]
    assert acc[(1, "1")].ACC == 1.0 and g[(1, "1")].G == 1.0
    assert dp[(1, "1")].DP is None and cen[(1, "1")].CEN == 0.0
    # square but misaligned: both classes ACC 0 and G null
    for c in ("1", "2"):
        assert acc[(2, c)].ACC == 0.0
        assert g[(2, c)].G is None


def test_class_rates_and_scores(spark, rollups):
    rates = by_key(batch.class_rates(spark, rollups).collect(), "msg_offset", "class_label")[(0, "1")]
    assert approx(rates.TPR, 0.833333) and approx(rates.TNR, 0.8) and approx(rates.PPV, 0.714286)
    assert approx(rates.NPV, 0.888889) and approx(rates.PRE, 0.375)
    f = by_key(batch.class_f_scores(spark, rollups).collect(), "msg_offset", "class_label")
    assert approx(f[(0, "1")].F1, 0.769231) and approx(f[(0, "2")].F1, 0.6) and approx(f[(0, "3")].F1, 0.888889)
    corr = by_key(batch.class_correlation_scores(spark, rollups).collect(), "msg_offset", "class_label")[(0, "1")]
    tp, tn, fp, fn, p, n, top, ton = 5, 8, 2, 1, 6, 10, 7, 9
    assert approx(corr.MCC, (tp * tn - fp * fn) / math.sqrt(p * n * top * ton))
    assert approx(corr.J, 5 / 8)
    ratios = by_key(batch.class_ratios(spark, rollups).collect(), "msg_offset", "class_label")[(0, "3")]
    # class 3 has FN = 0, so NLR = 0 and DOR undefined
    assert ratios.NLR == 0.0 and ratios.DOR is None and ratios.Q is None
    balance = by_key(batch.class_balance(spark, rollups).collect(), "msg_offset", "class_label")[(0, "1")]
    assert approx(balance.RACC, 6 * 7 / 256) and balance.AM == 1 and balance.HD == 3


def test_mcen(spark, rollups):
    rows = by_key(batch.metric_mcen(spark, rollups).collect(), "msg_offset", "class_label")
    # class 1: off-diagonal cells 1 and 2, P + TOP - TP = 8, base 4
    expected = -(1 / 8 * math.log(1 / 8, 4) + 2 / 8 * math.log(2 / 8, 4))
    assert approx(rows[(0, "1")].MCEN, expected)
    assert rows[(1, "1")].MCEN == 0.0


def test_overall_worked_matrix(spark, rollups):
    oa = by_key(batch.overall_accuracy(spark, rollups).collect(), "msg_offset")[(0,)]
    assert approx(oa.Overall_ACC, 0.75) and oa.ZeroOneLoss == 4 and approx(oa.NIR, 0.375) and approx(oa.SE, 0.108253)
    mm = by_key(batch.macro_micro_scores(spark, rollups).collect(), "msg_offset")[(0,)]
    assert approx(mm.TPR_Macro, 0.777778) and approx(mm.PPV_Macro, 0.754762)
    assert approx(mm.F1_Macro, 0.752707) and approx(mm.PPV_Micro, 0.75)
    k = by_key(batch.overall_kappa_family(spark, rollups).collect(), "msg_offset")[(0,)]
    assert approx(k.Kappa, 0.623529) and approx(k.Scott_PI, 0.620178) and approx(k.Bennett_S, 0.625)
    assert approx(by_key(batch.gwet_ac1(spark, rollups).collect(), "msg_offset")[(0,)].AC1, 0.627365)
    assert approx(by_key(batch.overall_mcc(spark, rollups).collect(), "msg_offset")[(0,)].Overall_MCC, 0.634742)
    assoc = by_key(batch.overall_association(spark, rollups).collect(), "msg_offset")[(0,)]
    assert approx(assoc.Chi_Squared, 15.047619) and assoc.DF == 4 and approx(assoc.Cramer_V, 0.685739)
    lam = by_key(batch.goodman_kruskal_lambda(spark, rollups).collect(), "msg_offset")[(0,)]
    assert approx(lam.LambdaA, 0.6) and approx(lam.LambdaB, 0.555556)
    assert approx(by_key(batch.adjusted_rand_index(spark, rollups).collect(), "msg_offset")[(0,)].ARI, 0.350394)
    info = by_key(batch.overall_information(spark, rollups).collect(), "msg_offset")[(0,)]
    got = [info.Reference_Entropy, info.Response_Entropy, info.Joint_Entropy, info.Conditional_Entropy,
           info.Mutual_Information, info.Cross_Entropy, info.KL_Divergence]
    for a, b in zip(got, [1.561278, 1.546180, 2.352217, 0.790939, 0.755241, 1.616760, 0.055482]):
        assert approx(a, b)
    cen = by_key(batch.overall_cen(spark, rollups).collect(), "msg_offset")
    assert approx(cen[(0,)].Overall_CEN, 0.368109) and cen[(1,)].Overall_CEN == 0.0


def test_krippendorff_alpha_matches_pairwise_definition(spark, rollups):
    # brute force: coincidence matrix of the two coders over every unit
    cells = {("1", "1"): 5, ("1", "2"): 1, ("2", "1"): 2, ("2", "2"): 3, ("2", "3"): 1, ("3", "3"): 4}
    o = {}
    for (a, b), n in cells.items():
        o[(a, b)] = o.get((a, b), 0) + n
        o[(b, a)] = o.get((b, a), 0) + n
    labels = {"1", "2", "3"}
    nc = {c: sum(v for (a, _), v in o.items() if a == c) for c in labels}
    total = sum(nc.values())
    do = sum(v for (a, b), v in o.items() if a != b)
    de = sum(nc[a] * nc[b] for a in labels for b in labels if a != b) / (total - 1)
    expected = 1 - do / de
    got = by_key(batch.krippendorff_alpha(spark, rollups).collect(), "msg_offset")[(0,)].Krippendorff_Alpha
    assert approx(got, expected)


def test_metric_report(spark, rollups):
    rows = by_key(batch.metric_report(spark, rollups, ["ACC", "Kappa", "DP"]).collect(), "msg_offset")
    assert len(rows) == len(MATRICES)
    assert approx(rows[(0,)].ACC["2"], 0.75)
    assert approx(rows[(0,)].Kappa["Kappa"], 0.623529)
    assert rows[(0,)].DP["3"] is None and approx(rows[(0,)].DP["1"], 0.717295)
    for bad in (3, 4, 5, 6, 8):
        assert rows[(bad,)].ACC == {"ACC": None}
    assert "confusion_matrix" not in batch.metric_report(spark, rollups).columns


def test_metric_report_rejects_unknown_names(spark, rollups):
    with pytest.raises(ValueError):
        batch.metric_report(spark, rollups, ["ACC", "NOT_A_METRIC"])


def test_square_matrix(spark, rollups):
    rows = batch.square_matrix(spark, rollups).collect()
    per = {}
    for r in rows:
        per.setdefault(r.msg_offset, {})[(r.true_label, r.prediction)] = r.n
    assert per[1] == {("1", "1"): 5}
    assert per[2] == {("1", "1"): 0, ("1", "2"): 3, ("2", "1"): 0, ("2", "2"): 0}
    assert len(per[0]) == 9 and per[0][("3", "1")] == 0
    assert set(per) == {0, 1, 2, 7, 11}


def test_adjusted_scores_worked_matrix(spark, rollups):
    rows = by_key(batch.class_adjusted_scores(spark, rollups).collect(), "msg_offset", "class_label")
    # class 1: TP 5, FN 1, FP 2, TN 8, N 10, POP 16
    tpr, tnr, nn = 5 / 6, 8 / 10, 10 / 16
    agm = (math.sqrt(tpr * tnr) + tnr * nn) / (1 + nn)
    f2 = 5 * 5 / (5 * 5 + 2 + 4 * 1)
    inv_f05 = 1.25 * 8 / (1.25 * 8 + 1 + 0.25 * 2)
    assert approx(rows[(0, "1")].AGM, agm)
    assert approx(rows[(0, "1")].AGF, math.sqrt(f2 * inv_f05))
    # a class never predicted has TPR 0, so AGM is 0
    assert rows[(2, "1")].AGM == 0.0
