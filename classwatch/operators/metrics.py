"""Quality metrics of confusion matrices as Spark expressions.

Each matrix (one message, or one window of the cell table) is summarized once
into per-class one-vs-rest counts plus a few cell-level sums, using
higher-order functions over its cell array. Every metric is then a plain
column expression over that summary, so a matrix is never re-parsed per
metric and no Python runs on executors. Work per matrix is polynomial in its
number of classes K and independent of the number of matrices, and because a
message's cells all come from one row, metrics of messages need no shuffle.

Notation for class j: TP = cell (j, j); P = row sum; TOP = column sum; POP =
total; FN = P - TP; FP = TOP - TP; TN = POP - TP - FN - FP; N = POP - P;
TON = POP - TOP. Every division is ``try_divide``, so undefined is null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_METRICS = ("ACC", "G", "DP", "CEN")

COUNT_NAMES = ["TP", "FN", "FP", "TN", "P", "N", "TOP", "TON", "POP"]


def _d(x: Column) -> Column:
    return x.cast("double")


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(_d(a), _d(b))


def _sum_long(arr: Column, pick: Callable[[Column], Column]) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, c: acc + pick(c))


def _sum_double(arr: Column, term: Callable[[Column], Column]) -> Column:
    """Sum of ``term`` over ``arr``; one null term makes the sum null."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, c: acc + term(c))


def _max(arr: Column, pick: Callable[[Column], Column]) -> Column:
    return F.array_max(F.transform(arr, pick))


# ---------------------------------------------------------------- summary


def matrix_classes_of(cells: Column) -> Column:
    """Every label of a cell array, as truth or prediction, sorted and distinct."""
    return F.array_sort(
        F.array_distinct(
            F.concat(F.transform(cells, lambda c: c["true_label"]), F.transform(cells, lambda c: c["prediction"]))
        )
    )


def class_stats(j: Column, cells: Column, pop: Column, k: Column) -> Column:
    """One-vs-rest counts of class ``j`` in a matrix given as a cell array, with its POP and K."""
    tp = _sum_long(F.filter(cells, lambda c: (c["true_label"] == j) & (c["prediction"] == j)), lambda c: c["n"])
    p = _sum_long(F.filter(cells, lambda c: c["true_label"] == j), lambda c: c["n"])
    top = _sum_long(F.filter(cells, lambda c: c["prediction"] == j), lambda c: c["n"])
    off = F.filter(
        cells,
        lambda c: (c["true_label"] != c["prediction"]) & (c["n"] > 0) & ((c["true_label"] == j) | (c["prediction"] == j)),
    )
    off_nln = _sum_double(off, lambda c: _d(c["n"]) * F.ln(_d(c["n"])))
    zero = F.lit(0).cast("long")
    row_max = F.coalesce(_max(F.filter(cells, lambda c: c["true_label"] == j), lambda c: c["n"]), zero)
    col_max = F.coalesce(_max(F.filter(cells, lambda c: c["prediction"] == j), lambda c: c["n"]), zero)
    return F.struct(
        j.alias("class_label"),
        tp.alias("TP"),
        (p - tp).alias("FN"),
        (top - tp).alias("FP"),
        (pop - p - top + tp).alias("TN"),
        p.alias("P"),
        (pop - p).alias("N"),
        top.alias("TOP"),
        (pop - top).alias("TON"),
        pop.alias("POP"),
        k.alias("K"),
        off_nln.alias("OFF_NLN"),
        row_max.alias("ROW_MAX"),
        col_max.alias("COL_MAX"),
    )


def matrix_summary(cells: Column, classes: Column | None = None) -> Column:
    """Summary struct of one matrix given its cell array (and optionally its class list).

    Fields: POP, K, classes, per_class (array of ``class_stats`` structs) and
    cells. Overall metrics read it without exploding; per-class tables use
    ``class_metrics``, which explodes the class list first.
    """
    if classes is None:
        classes = matrix_classes_of(cells)
    pop = _sum_long(cells, lambda c: c["n"])
    k = F.size(classes)
    return F.struct(
        pop.alias("POP"),
        k.alias("K"),
        classes.alias("classes"),
        F.transform(classes, lambda j: class_stats(j, cells, pop, k)).alias("per_class"),
        cells.alias("cells"),
    )


def with_summary(df: DataFrame, cells_col: str = "cells", classes_col: str | None = "classes") -> DataFrame:
    """Append the ``summary`` struct; rows without cells are kept with a null summary."""
    classes = F.col(classes_col) if classes_col else None
    summary = matrix_summary(F.col(cells_col), classes)
    return df.withColumn("summary", F.when(F.size(F.col(cells_col)) > 0, summary))


# ---------------------------------------------------------------- per class


def TP(s): return s["TP"]
def FN(s): return s["FN"]
def FP(s): return s["FP"]
def TN(s): return s["TN"]
def P(s): return s["P"]
def N(s): return s["N"]
def TOP(s): return s["TOP"]
def TON(s): return s["TON"]
def POP(s): return s["POP"]


def TPR(s): return _div(s["TP"], s["P"])
def TNR(s): return _div(s["TN"], s["N"])
def PPV(s): return _div(s["TP"], s["TOP"])
def NPV(s): return _div(s["TN"], s["TON"])
def FNR(s): return 1 - TPR(s)
def FPR(s): return 1 - TNR(s)
def FDR(s): return 1 - PPV(s)
def FOR(s): return 1 - NPV(s)
def ACC(s): return _div(s["TP"] + s["TN"], s["POP"])
def ERR(s): return 1 - ACC(s)
def PRE(s): return _div(s["P"], s["POP"])


def G(s): return F.sqrt(PPV(s) * TPR(s))


def DP(s):
    any_zero = (s["TP"] == 0) | (s["FN"] == 0) | (s["FP"] == 0) | (s["TN"] == 0)
    x = F.log10(F.try_divide(TPR(s), 1 - TPR(s)))
    y = F.log10(F.try_divide(TNR(s), 1 - TNR(s)))
    return F.when(~any_zero, F.lit(math.sqrt(3) / math.pi) * (x + y))


def _log_base(s):
    return F.ln(F.lit(2.0) * (F.greatest(s["K"], F.lit(2)) - 1))


def _entropy_over(s, total):
    # -sum p log_b p with p = n / total over the off-diagonal cells of row j and column j
    t = _d(total)
    num = _d(s["FN"] + s["FP"]) * F.ln(t) - s["OFF_NLN"]
    return F.when(t > 0, F.when(s["FN"] + s["FP"] == 0, F.lit(0.0)).otherwise(F.try_divide(num, t * _log_base(s))))


def CEN(s): return _entropy_over(s, s["P"] + s["TOP"])
def MCEN(s): return _entropy_over(s, s["P"] + s["TOP"] - s["TP"])


def _f_beta(s, beta):
    b2 = beta * beta
    return _div((1 + b2) * s["TP"], (1 + b2) * s["TP"] + s["FP"] + b2 * s["FN"])


def F1(s): return _f_beta(s, 1.0)
def F05(s): return _f_beta(s, 0.5)
def F2(s): return _f_beta(s, 2.0)


def MCC(s):
    num = _d(s["TP"]) * _d(s["TN"]) - _d(s["FP"]) * _d(s["FN"])
    den = F.sqrt(_d(s["P"]) * _d(s["N"]) * _d(s["TOP"]) * _d(s["TON"]))
    return F.try_divide(num, den)


def J(s): return _div(s["TP"], s["P"] + s["TOP"] - s["TP"])
def BM(s): return TPR(s) + TNR(s) - 1
def MK(s): return PPV(s) + NPV(s) - 1
def GM(s): return F.sqrt(TPR(s) * TNR(s))
def AUC(s): return (TPR(s) + TNR(s)) / 2
def AUPR(s): return (PPV(s) + TPR(s)) / 2
def ICSI(s): return PPV(s) + TPR(s) - 1
def PLR(s): return F.try_divide(TPR(s), FPR(s))
def NLR(s): return F.try_divide(FNR(s), TNR(s))
def DOR(s): return F.try_divide(PLR(s), NLR(s))
def Q(s): return F.try_divide(DOR(s) - 1, DOR(s) + 1)
def LS(s): return F.try_divide(PPV(s), PRE(s))
def IS(s): return F.when(LS(s) > 0, F.log2(LS(s)))
def RACC(s): return F.try_divide(_d(s["P"]) * _d(s["TOP"]), _d(s["POP"]) * _d(s["POP"]))
def RACCU(s): return F.pow(_div(s["P"] + s["TOP"], 2 * s["POP"]), 2)
def AM(s): return s["TOP"] - s["P"]
def BCD(s): return _div(F.abs(AM(s)), 2 * s["POP"])
def HD(s): return s["FN"] + s["FP"]
def OC(s): return _div(s["TP"], F.least(s["P"], s["TOP"]))
def BB(s): return _div(s["TP"], F.greatest(s["P"], s["TOP"]))
def OOC(s): return F.try_divide(_d(s["TP"]), F.sqrt(_d(s["P"]) * _d(s["TOP"])))
def dInd(s): return F.sqrt(F.pow(FPR(s), 2) + F.pow(FNR(s), 2))
def sInd(s): return 1 - dInd(s) / math.sqrt(2)
def IBA(s): return (1 + TPR(s) - TNR(s)) * TPR(s) * TNR(s)
def OP(s): return ACC(s) - F.try_divide(F.abs(TNR(s) - TPR(s)), TNR(s) + TPR(s))


def AGM(s):
    # adjusted geometric mean: (GM + TNR * Nn) / (1 + Nn) with Nn the share of negatives; 0 when TPR is 0
    nn = _div(s["N"], s["POP"])
    return F.when(TPR(s) == 0, F.lit(0.0)).otherwise(F.try_divide(GM(s) + TNR(s) * nn, 1 + nn))


def AGF(s):
    # adjusted F-score: sqrt(F2 x inverted F0.5), the inverted score swapping positives and negatives
    inv = _div(1.25 * s["TN"], 1.25 * s["TN"] + s["FN"] + 0.25 * s["FP"])
    return F.sqrt(F2(s) * inv)


PER_CLASS: dict[str, Callable[[Column], Column]] = {
    name: fn
    for name, fn in {
        "TP": TP, "FN": FN, "FP": FP, "TN": TN, "P": P, "N": N, "TOP": TOP, "TON": TON, "POP": POP,
        "ACC": ACC, "G": G, "DP": DP, "CEN": CEN, "MCEN": MCEN,
        "TPR": TPR, "TNR": TNR, "PPV": PPV, "NPV": NPV, "FNR": FNR, "FPR": FPR, "FDR": FDR, "FOR": FOR,
        "ERR": ERR, "PRE": PRE,
        "F1": F1, "F05": F05, "F2": F2,
        "MCC": MCC, "J": J, "BM": BM, "MK": MK,
        "GM": GM, "AUC": AUC, "AUPR": AUPR, "ICSI": ICSI,
        "PLR": PLR, "NLR": NLR, "DOR": DOR, "Q": Q, "LS": LS, "IS": IS,
        "RACC": RACC, "RACCU": RACCU, "AM": AM, "BCD": BCD, "HD": HD, "OC": OC, "BB": BB, "OOC": OOC,
        "dInd": dInd, "sInd": sInd, "IBA": IBA, "OP": OP,
        "AGM": AGM, "AGF": AGF,
    }.items()
}

# ---------------------------------------------------------------- overall


def _pc(m):
    return m["per_class"]


def _sum_tp(m): return _sum_long(_pc(m), lambda s: s["TP"])


def Overall_ACC(m): return _div(_sum_tp(m), m["POP"])
def ZeroOneLoss(m): return m["POP"] - _sum_tp(m)
def HammingLoss(m): return 1 - Overall_ACC(m)
def NIR(m): return _div(_max(_pc(m), lambda s: s["P"]), m["POP"])
def SE(m): return F.sqrt(F.try_divide(Overall_ACC(m) * (1 - Overall_ACC(m)), _d(m["POP"])))
def CI_low(m): return Overall_ACC(m) - 1.96 * SE(m)
def CI_high(m): return Overall_ACC(m) + 1.96 * SE(m)


def _macro(m, fn):
    return F.try_divide(_sum_double(_pc(m), fn), _d(m["K"]))


def TPR_Macro(m): return _macro(m, TPR)
def PPV_Macro(m): return _macro(m, PPV)
def F1_Macro(m): return _macro(m, F1)
def AUNU(m): return _macro(m, AUC)
def CSI(m): return _macro(m, ICSI)
def CBA(m): return _macro(m, BB)
def AUNP(m): return _sum_double(_pc(m), lambda s: PRE(s) * AUC(s))
def TPR_Micro(m): return _div(_sum_tp(m), _sum_long(_pc(m), lambda s: s["P"]))
def PPV_Micro(m): return _div(_sum_tp(m), _sum_long(_pc(m), lambda s: s["TOP"]))


def F1_Micro(m):
    p, r = PPV_Micro(m), TPR_Micro(m)
    return F.try_divide(2 * p * r, p + r)


def _agreement(m, pe):
    return F.try_divide(Overall_ACC(m) - pe, 1 - pe)


def _ke(m): return F.greatest(m["K"], F.lit(2))


def Kappa(m): return _agreement(m, _sum_double(_pc(m), RACC))
def Scott_PI(m): return _agreement(m, _sum_double(_pc(m), RACCU))
def Bennett_S(m): return _agreement(m, 1.0 / _d(_ke(m)))


def AC1(m):
    def q(s): return _div(s["P"] + s["TOP"], 2 * s["POP"])
    pe = F.try_divide(_sum_double(_pc(m), lambda s: q(s) * (1 - q(s))), _d(_ke(m) - 1))
    return _agreement(m, pe)


def Krippendorff_Alpha(m):
    # nominal alpha for two coders (truth and prediction) with no missing values:
    # ((n - 1) sum o_cc - sum n_c (n_c - 1)) / (n (n - 1) - sum n_c (n_c - 1)), n = 2 POP
    n = 2 * _d(m["POP"])
    agree = 2 * _d(_sum_tp(m))
    expect = _sum_double(_pc(m), lambda s: _d(s["P"] + s["TOP"]) * _d(s["P"] + s["TOP"] - 1))
    return F.try_divide((n - 1) * agree - expect, n * (n - 1) - expect)


def Overall_MCC(m):
    pop = _d(m["POP"])
    num = pop * _d(_sum_tp(m)) - _sum_double(_pc(m), lambda s: _d(s["P"]) * _d(s["TOP"]))
    a = pop * pop - _sum_double(_pc(m), lambda s: _d(s["TOP"]) * _d(s["TOP"]))
    b = pop * pop - _sum_double(_pc(m), lambda s: _d(s["P"]) * _d(s["P"]))
    return F.try_divide(num, F.sqrt(a * b))


def _margins(m):
    keys = F.transform(_pc(m), lambda s: s["class_label"])
    p = F.map_from_arrays(keys, F.transform(_pc(m), lambda s: _d(s["P"])))
    top = F.map_from_arrays(keys, F.transform(_pc(m), lambda s: _d(s["TOP"])))
    return p, top


def Chi_Squared(m):
    # (n - E)^2 / E with E = P_i TOP_k / POP, summed over the non-zero cells; each
    # other cell adds its E, and all E add up to POP. Products of counts come before
    # any division, so independent labels give exactly 0.
    p, top = _margins(m)
    pop = _d(m["POP"])
    nz = F.filter(m["cells"], lambda c: c["n"] > 0)
    margins = lambda c: F.element_at(p, c["true_label"]) * F.element_at(top, c["prediction"])
    off = lambda c: _d(c["n"]) * pop - margins(c)
    written = _sum_double(nz, lambda c: off(c) * off(c) / (pop * margins(c)))
    absent = F.greatest(pop * pop - _sum_double(nz, margins), F.lit(0.0)) / pop
    empty_margin = F.exists(_pc(m), lambda c: (c["P"] == 0) | (c["TOP"] == 0))
    return F.when(~empty_margin, written + absent)


def DF(m): return ((m["K"] - 1) * (m["K"] - 1)).cast("long")
def Phi_Squared(m): return F.try_divide(Chi_Squared(m), _d(m["POP"]))
def Cramer_V(m): return F.sqrt(F.try_divide(Phi_Squared(m), _d(_ke(m) - 1)))
def Pearson_C(m): return F.sqrt(F.try_divide(Chi_Squared(m), Chi_Squared(m) + _d(m["POP"])))


def LambdaA(m):
    big_p = _max(_pc(m), lambda s: s["P"])
    return _div(_sum_long(_pc(m), lambda s: s["COL_MAX"]) - big_p, m["POP"] - big_p)


def LambdaB(m):
    big_top = _max(_pc(m), lambda s: s["TOP"])
    return _div(_sum_long(_pc(m), lambda s: s["ROW_MAX"]) - big_top, m["POP"] - big_top)


def _c2(x):
    x = _d(x)
    return x * (x - 1) / 2


def ARI(m):
    s = _sum_double(m["cells"], lambda c: _c2(c["n"]))
    a = _sum_double(_pc(m), lambda c: _c2(c["P"]))
    b = _sum_double(_pc(m), lambda c: _c2(c["TOP"]))
    # times the pairs of POP, so that a zero denominator is exactly 0
    pairs = _c2(m["POP"])
    return F.try_divide(s * pairs - a * b, (a + b) / 2 * pairs - a * b)


def _plogp(x):
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))


def Reference_Entropy(m): return -_sum_double(_pc(m), lambda s: _plogp(PRE(s)))
def Response_Entropy(m): return -_sum_double(_pc(m), lambda s: _plogp(_div(s["TOP"], s["POP"])))


def Joint_Entropy(m):
    return -_sum_double(m["cells"], lambda c: _plogp(_div(c["n"], m["POP"])))


def Conditional_Entropy(m): return Joint_Entropy(m) - Reference_Entropy(m)
def Mutual_Information(m): return Response_Entropy(m) - Conditional_Entropy(m)


def Cross_Entropy(m):
    def term(s):
        r, q = PRE(s), _div(s["TOP"], s["POP"])
        return F.when(r > 0, r * F.log2(F.when(q > 0, q))).otherwise(F.lit(0.0))

    return -_sum_double(_pc(m), term)


def KL_Divergence(m):
    def term(s):
        r, q = PRE(s), _div(s["TOP"], s["POP"])
        return F.when(r > 0, r * F.log2(F.try_divide(r, F.when(q > 0, q)))).otherwise(F.lit(0.0))

    return _sum_double(_pc(m), term)


def Overall_CEN(m):
    return _sum_double(
        _pc(m), lambda s: F.coalesce(CEN(s) * _div(s["P"] + s["TOP"], 2 * s["POP"]), F.lit(0.0))
    )


OVERALL: dict[str, Callable[[Column], Column]] = {
    "Overall_ACC": Overall_ACC, "ZeroOneLoss": ZeroOneLoss, "HammingLoss": HammingLoss, "NIR": NIR,
    "SE": SE, "CI_low": CI_low, "CI_high": CI_high,
    "TPR_Macro": TPR_Macro, "PPV_Macro": PPV_Macro, "F1_Macro": F1_Macro, "AUNU": AUNU, "CSI": CSI,
    "CBA": CBA, "AUNP": AUNP, "TPR_Micro": TPR_Micro, "PPV_Micro": PPV_Micro, "F1_Micro": F1_Micro,
    "Kappa": Kappa, "Scott_PI": Scott_PI, "Bennett_S": Bennett_S, "AC1": AC1,
    "Krippendorff_Alpha": Krippendorff_Alpha, "Overall_MCC": Overall_MCC,
    "Chi_Squared": Chi_Squared, "DF": DF, "Phi_Squared": Phi_Squared, "Cramer_V": Cramer_V, "Pearson_C": Pearson_C,
    "LambdaA": LambdaA, "LambdaB": LambdaB, "ARI": ARI,
    "Reference_Entropy": Reference_Entropy, "Response_Entropy": Response_Entropy, "Joint_Entropy": Joint_Entropy,
    "Conditional_Entropy": Conditional_Entropy, "Mutual_Information": Mutual_Information,
    "Cross_Entropy": Cross_Entropy, "KL_Divergence": KL_Divergence, "Overall_CEN": Overall_CEN,
}

# Integer-valued statistics keep a bigint type in tables.
LONG_VALUED = set(COUNT_NAMES) | {"AM", "HD", "ZeroOneLoss", "DF"}

# Named groups of statistics, as published together.
GROUPS: dict[str, list[str]] = {
    "class_counts": COUNT_NAMES,
    "class_rates": ["TPR", "TNR", "PPV", "NPV", "FNR", "FPR", "FDR", "FOR", "ERR", "PRE"],
    "class_f_scores": ["F1", "F05", "F2"],
    "class_correlation_scores": ["MCC", "J", "BM", "MK"],
    "class_curve_scores": ["GM", "AUC", "AUPR", "ICSI"],
    "class_ratios": ["PLR", "NLR", "DOR", "Q", "LS", "IS"],
    "class_balance": ["RACC", "RACCU", "AM", "BCD", "HD", "OC", "BB", "OOC", "dInd", "sInd", "IBA", "OP"],
    "class_adjusted_scores": ["AGM", "AGF"],
    "overall_accuracy": ["Overall_ACC", "ZeroOneLoss", "HammingLoss", "NIR", "SE", "CI_low", "CI_high"],
    "macro_micro_scores": [
        "TPR_Macro", "PPV_Macro", "F1_Macro", "AUNU", "CSI", "CBA", "AUNP", "TPR_Micro", "PPV_Micro", "F1_Micro",
    ],
    "overall_kappa_family": ["Kappa", "Scott_PI", "Bennett_S"],
    "gwet_ac1": ["AC1"],
    "krippendorff_alpha": ["Krippendorff_Alpha"],
    "overall_mcc": ["Overall_MCC"],
    "overall_association": ["Chi_Squared", "DF", "Phi_Squared", "Cramer_V", "Pearson_C"],
    "goodman_kruskal_lambda": ["LambdaA", "LambdaB"],
    "adjusted_rand_index": ["ARI"],
    "overall_information": [
        "Reference_Entropy", "Response_Entropy", "Joint_Entropy", "Conditional_Entropy",
        "Mutual_Information", "Cross_Entropy", "KL_Divergence",
    ],
    "overall_cen": ["Overall_CEN"],
}


def check_names(names: Sequence[str]) -> None:
    """Fail before any output when a metric name is unknown."""
    unknown = [n for n in names if n not in PER_CLASS and n not in OVERALL]
    if unknown:
        raise ValueError(f"unknown metric names: {unknown}")


def _typed(name: str, col: Column) -> Column:
    return col.cast("long" if name in LONG_VALUED else "double").alias(name)


def class_metrics(
    df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    cells_col: str = "cells",
    classes_col: str | None = "classes",
) -> DataFrame:
    """One row per matrix and class: ``keys``, class_label and the per-class ``names``.

    The class list is exploded first and each class's counts are computed in
    the projection after it, so the generator only ever reads a plain column.
    Matrices without cells give no rows.
    """
    unknown = [n for n in names if n not in PER_CLASS]
    if unknown:
        raise ValueError(f"not per-class metrics: {unknown}")
    cells = F.col(cells_col)
    classes = F.col(classes_col) if classes_col else matrix_classes_of(cells)
    base = df.select(
        *keys,
        cells.alias("_cells"),
        _sum_long(cells, lambda c: c["n"]).alias("_pop"),
        F.size(classes).alias("_k"),
        F.when(F.size(cells) > 0, classes).alias("_classes"),
    )
    per_class = base.select(*keys, "_cells", "_pop", "_k", F.explode("_classes").alias("_j"))
    rows = per_class.select(
        *keys, class_stats(F.col("_j"), F.col("_cells"), F.col("_pop"), F.col("_k")).alias("s")
    )
    s = F.col("s")
    return rows.select(*keys, s["class_label"].alias("class_label"), *[_typed(n, PER_CLASS[n](s)) for n in names])


def overall_metrics(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per matrix with cells: ``keys`` and the overall ``names``."""
    unknown = [n for n in names if n not in OVERALL]
    if unknown:
        raise ValueError(f"not overall metrics: {unknown}")
    one = df.select(*keys, F.explode(F.when(F.col("summary").isNotNull(), F.array("summary"))).alias("m"))
    m = F.col("m")
    return one.select(*keys, *[_typed(n, OVERALL[n](m)) for n in names])


def metric_map(name: str, summary: Column) -> Column:
    """``map<string,double>`` for one metric: per class, or ``{name: value}``; ``{name: null}`` without cells."""
    if name in PER_CLASS:
        fn = PER_CLASS[name]
        value = F.map_from_arrays(
            F.transform(summary["per_class"], lambda s: s["class_label"]),
            F.transform(summary["per_class"], lambda s: _d(fn(s))),
        )
    else:
        value = F.create_map(F.lit(name), _d(OVERALL[name](summary)))
    missing = F.create_map(F.lit(name), F.lit(None).cast("double"))
    return F.when(summary.isNull(), missing).otherwise(value)


def metric_report(df: DataFrame, keys: Sequence[str], names: Sequence[str] = DEFAULT_METRICS) -> DataFrame:
    """One row per matrix with one map column per requested metric name."""
    check_names(names)
    return df.select(*keys, *[metric_map(n, F.col("summary")).alias(n) for n in names])
