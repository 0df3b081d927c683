"""Batch jobs of the monitor, one function per named job.

Every job takes the Spark session and the folder holding the monitor's
tables, reads what it needs and returns its result as a DataFrame. Jobs that
publish (clean tables, outcomes, matrices, metric records) write to the
shared work folder first and return the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classwatch.functions.labels import normalize_label
from classwatch.functions.times import utc_day
from classwatch.operators import analysis, changes, confusion, distinct_ids, labelling, lags, ledger, metrics, partials, quality, restatement, skew
from classwatch.operators.degrade import mask_features
from classwatch.operators.joins import DEFAULT_TOLERANCE_SECONDS, join_labels as pair_labels
from classwatch.operators.scoring import LinearModel, model_ids, score_shipped_model, ship_model
from classwatch.operators.scoring import score_linear as linear_scores
from classwatch.operators.training import fit_linear_classifier, refit_on_outcomes, usable_records
from classwatch.sources import labelled, tables
from classwatch.sources.matrix_text import explode_cells, with_parsed_matrix
from classwatch.sources.messages import FEATURES, clean_labels, clean_samples, decode_labels, q
from classwatch.sources.sinks import new_output, publish, write_messages

DEFAULT_MODEL = "wine-sgd-v1"
MESSAGE_KEYS = ["msg_offset", "window_start", "window_end"]
WINDOW_KEYS = ["window_start", "window_end"]


# ---------------------------------------------------------------- ingestion


def ingest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean samples: decoded, features as numbers, incomplete records dropped."""
    msgs = tables.read_messages(spark, tables_dir, tables.SAMPLE_MESSAGES)
    return clean_samples(msgs).select("msg_offset", "id", *[q(f) for f in FEATURES], "time_stamp")


def ingest_labels(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean labels table: decoded, labels normalized, incomplete records dropped, written."""
    msgs = tables.read_messages(spark, tables_dir, tables.LABEL_MESSAGES)
    clean = clean_labels(msgs).select("msg_offset", "id", "true_label", "time_stamp")
    return publish(spark, clean, "clean_labels", output)


def decode_label_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label message in the label schema, malformed ones as rows of nulls, labels as written."""
    msgs = tables.read_messages(spark, tables_dir, tables.LABEL_MESSAGES)
    return decode_labels(msgs).select("msg_offset", "id", "true_label", "time_stamp")


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw label text with its class key and message count."""
    raw = decode_label_messages(spark, tables_dir).where(F.col("true_label").isNotNull())
    counts = raw.groupBy(F.col("true_label").alias("raw_label")).agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.select("raw_label", normalize_label(F.col("raw_label")).alias("class_label"), "n_messages")


def invalid_sample_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine table of the sample messages cleaning drops, with reasons."""
    msgs = tables.read_messages(spark, tables_dir, tables.SAMPLE_MESSAGES)
    return publish(spark, quality.quarantine_samples(msgs), "quarantine_samples", output)


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily received, malformed, incomplete and kept counts per topic."""
    s = quality.classify_samples(tables.read_messages(spark, tables_dir, tables.SAMPLE_MESSAGES))
    lab = quality.classify_labels(tables.read_messages(spark, tables_dir, tables.LABEL_MESSAGES))
    return quality.daily_quality(s, "samples").unionByName(quality.daily_quality(lab, "labels"))


# ---------------------------------------------------------------- scoring and outcomes


def _model(spark: SparkSession, tables_dir: str, model_id: str) -> LinearModel:
    coefs = tables.read_table(spark, tables_dir, tables.MODEL_COEFFICIENTS)
    return LinearModel.from_coefficients(coefs, model_id)


def _clean_samples(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    return clean_samples(tables.read_messages(spark, tables_dir, tables.SAMPLE_MESSAGES), keep)


def _clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_labels(tables.read_messages(spark, tables_dir, tables.LABEL_MESSAGES))


def score_linear(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Prediction and winning score of a coefficient-table model for every clean sample."""
    coefs = tables.read_table(spark, tables_dir, tables.MODEL_COEFFICIENTS)
    scored = linear_scores(_clean_samples(spark, tables_dir), coefs, model_id)
    return scored.select("msg_offset", "id", "time_stamp", "prediction", "score")


def score_model(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Predictions of a serialized model shipped to the workers and loaded once per worker.

    The shipped artifact here is the coefficient-table model as a NumPy
    classifier; any object with ``predict(pandas.DataFrame)`` works the same.
    """
    model = _model(spark, tables_dir, model_id).to_numpy()
    shipped = ship_model(spark, model)
    samples = _clean_samples(spark, tables_dir)
    return score_shipped_model(samples, shipped, model.features).select("msg_offset", "id", "time_stamp", "prediction")


def join_labels(spark: SparkSession, tables_dir: str, tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Clean samples paired with clean labels of the same id issued 0 to ``tolerance`` seconds later."""
    pairs = pair_labels(_clean_samples(spark, tables_dir), _clean_labels(spark, tables_dir), tolerance_seconds)
    return pairs.select("sample_offset", "label_offset", "id", "time_stamp", "label_time", "true_label")


def outcomes(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_MODEL,
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS,
    sample_cols: Sequence[str] = (),
) -> DataFrame:
    """Scored samples joined to their labels: one outcome per (sample, label) pair."""
    model = _model(spark, tables_dir, model_id)
    envelope = ["msg_offset", *[c for c in sample_cols if c in ("msg_key", "msg_partition", "broker_ts")]]
    scored = model.predict(_clean_samples(spark, tables_dir, envelope), "prediction")
    return pair_labels(
        scored, _clean_labels(spark, tables_dir), tolerance_seconds, sample_cols=["prediction", *sample_cols]
    )


def build_outcomes(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_MODEL,
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Outcome records (sample and label offsets, sample time, prediction, truth), written."""
    out = outcomes(spark, tables_dir, model_id, tolerance_seconds).select(
        "sample_offset", "label_offset", "time_stamp", "prediction", "true_label"
    )
    return publish(spark, out, "outcomes", output)


# ---------------------------------------------------------------- matrices from outcomes


def fine_window_cells(spark: SparkSession, tables_dir: str, window_seconds: int = confusion.FINE_WINDOW_SECONDS) -> DataFrame:
    """Sparse confusion cells per 60 s window of the outcomes."""
    return confusion.window_cells(outcomes(spark, tables_dir), window_seconds).select(*confusion.CELL_COLUMNS)


def window_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 60 s window's cells folded into one nested map."""
    return confusion.window_matrices(fine_window_cells(spark, tables_dir)).select(*WINDOW_KEYS, "confusion_matrix")


def encode_matrix_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One JSON message per 60 s window, written to a message folder."""
    base = output or new_output(spark, "matrix_messages")
    messages = confusion.encode_matrix_messages(window_matrices(spark, tables_dir))
    written = publish(spark, messages, "matrix_messages", f"{base}/table")
    write_messages(written, f"{base}/messages")
    return written


def _window_metrics(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    return metrics.class_metrics(confusion.window_cell_arrays(cells), WINDOW_KEYS, list(names), "cells", None)


def monitor_batch(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_MODEL,
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS,
    fine_seconds: int = confusion.FINE_WINDOW_SECONDS,
    coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS,
    names: Sequence[str] = metrics.DEFAULT_METRICS,
) -> DataFrame:
    """The whole monitor in batch: raw messages to per-class metrics per coarse window.

    Fine matrices, coarse matrices and metric records are each written, and
    each stage reads the table the previous one wrote.
    """
    confusion.check_multiple(coarse_seconds, fine_seconds)
    metrics.check_names(names)
    fine = confusion.window_cells(outcomes(spark, tables_dir, model_id, tolerance_seconds), fine_seconds)
    fine = publish(spark, fine, "fine_cells")
    coarse = publish(spark, confusion.rollup_cells(fine, coarse_seconds, fine_seconds), "coarse_cells")
    return publish(spark, _window_metrics(coarse, names), "window_metrics")


# ---------------------------------------------------------------- partial matrices


def matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of every partial-matrix message with a usable matrix."""
    msgs = tables.read_messages(spark, tables_dir, tables.MATRIX_MESSAGES)
    return explode_cells(msgs, MESSAGE_KEYS)


def dedupe_replayed_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each partial published again by a redone micro-batch."""
    msgs = tables.read_messages(spark, tables_dir, tables.MATRIX_MESSAGES).select(
        "query_id", "batch_id", "window_start", "window_end", "msg_offset", "confusion_matrix"
    )
    return partials.dedupe_replayed(msgs).select(
        "query_id", "batch_id", "window_start", "window_end", "msg_offset", "confusion_matrix"
    )


def merge_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all kept partials of each 60 s window, cell by cell."""
    kept = dedupe_replayed_partials(spark, tables_dir)
    return confusion.merge_cells(explode_cells(kept, WINDOW_KEYS)).select(*confusion.CELL_COLUMNS)


def rollup_windows(spark: SparkSession, tables_dir: str, coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS) -> DataFrame:
    """60 s matrices merged into coarse tumbling windows."""
    confusion.check_multiple(coarse_seconds, confusion.FINE_WINDOW_SECONDS)
    return confusion.rollup_cells(merge_matrices(spark, tables_dir), coarse_seconds).select(*confusion.CELL_COLUMNS)


def rollup_cascade(spark: SparkSession, tables_dir: str, levels: Sequence[int] = confusion.CASCADE_LEVELS) -> DataFrame:
    """Matrices at several window lengths, each level merged from the one below."""
    for fine, coarse in zip(levels, list(levels)[1:]):
        confusion.check_multiple(coarse, fine)
    finest = publish(spark, merge_matrices(spark, tables_dir), "fine_cells")
    return confusion.rollup_cascade(finest, levels)


def rollup_metrics(
    spark: SparkSession,
    tables_dir: str,
    coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS,
    names: Sequence[str] = metrics.DEFAULT_METRICS,
) -> DataFrame:
    """Batch rollup and metric stages: coarse matrices written, then per-class metrics written."""
    metrics.check_names(names)
    coarse = publish(spark, rollup_windows(spark, tables_dir, coarse_seconds), "coarse_cells")
    return publish(spark, _window_metrics(coarse, names), "window_metrics")


def partial_batch_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows, outcomes and time span published by every run and micro-batch."""
    kept = with_parsed_matrix(dedupe_replayed_partials(spark, tables_dir))
    return partials.batch_extent(kept)


def new_class_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each class first appeared as a true label and as a prediction."""
    return partials.class_first_seen(merge_matrices(spark, tables_dir))


def rollup_late_drop(spark: SparkSession, tables_dir: str, coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS) -> DataFrame:
    """Which partials a zero-delay rollup drops when they arrive one per trigger."""
    msgs = tables.read_messages(spark, tables_dir, tables.MATRIX_MESSAGES)
    return partials.late_drops(msgs, coarse_seconds)


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current batch ledger from its log of writes."""
    return ledger.upsert_ledger(tables.read_table(spark, tables_dir, tables.BATCH_LEDGER))


def compact_ledger(
    spark: SparkSession, tables_dir: str, appends: int = 24, compact_every: int = 8, folder: str | None = None
) -> DataFrame:
    """The ledger's writes stored in order of entry_id, in ``appends`` steps with compactions between them; what readers see last."""
    writes = tables.read_table(spark, tables_dir, tables.BATCH_LEDGER).select(*ledger.LEDGER_COLUMNS)
    stored = ledger.stored_ledger(folder or new_output(spark, "compact_ledger"), compact_every)
    first, last = writes.agg(F.min("entry_id"), F.max("entry_id")).first()
    if first is not None:
        step = (last - first) // appends + 1
        for start in range(first, last + 1, step):
            stored.append(writes.where(F.col("entry_id").between(start, start + step - 1)))
    stored.compact(spark)
    return stored.current(spark)


def uncommitted_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-batches that started but never finished, with what they already published."""
    current = ledger_upsert(spark, tables_dir)
    msgs = tables.read_messages(spark, tables_dir, tables.MATRIX_MESSAGES)
    return ledger.unfinished_batches(current, msgs)


# ---------------------------------------------------------------- coarse matrix messages and metrics


def _rollup_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = tables.read_messages(spark, tables_dir, tables.ROLLUP_MESSAGES).select(*MESSAGE_KEYS, "confusion_matrix")
    return metrics.with_summary(with_parsed_matrix(msgs))


def square_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coarse matrix message zero-filled to K x K over its classes."""
    msgs = tables.read_messages(spark, tables_dir, tables.ROLLUP_MESSAGES).select(*MESSAGE_KEYS, "confusion_matrix")
    return confusion.square_cells(with_parsed_matrix(msgs), MESSAGE_KEYS)


def message_class_metrics(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> DataFrame:
    """Per-class statistics ``names`` for every coarse matrix message."""
    msgs = tables.read_messages(spark, tables_dir, tables.ROLLUP_MESSAGES).select(*MESSAGE_KEYS, "confusion_matrix")
    return metrics.class_metrics(with_parsed_matrix(msgs), MESSAGE_KEYS, list(names))


def message_overall_metrics(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> DataFrame:
    """Overall statistics ``names`` for every coarse matrix message."""
    return metrics.overall_metrics(_rollup_summaries(spark, tables_dir), MESSAGE_KEYS, list(names))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest counts per class (TP, FN, FP, TN and the margins) of every coarse matrix message."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_counts"])


def metric_acc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class one-vs-rest accuracy of every coarse matrix message."""
    return message_class_metrics(spark, tables_dir, ["ACC"])


def metric_g(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class G-measure (geometric mean of precision and recall) of every coarse matrix message."""
    return message_class_metrics(spark, tables_dir, ["G"])


def metric_dp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class discriminant power of every coarse matrix message; null where a one-vs-rest count is zero."""
    return message_class_metrics(spark, tables_dir, ["DP"])


def metric_cen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class confusion entropy of every coarse matrix message."""
    return message_class_metrics(spark, tables_dir, ["CEN"])


def metric_mcen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class modified confusion entropy of every coarse matrix message."""
    return message_class_metrics(spark, tables_dir, ["MCEN"])


def class_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class recall, specificity, precision, NPV, their complements, error rate and prevalence."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_rates"])


def class_f_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class F1, F0.5 and F2 of every coarse matrix message."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_f_scores"])


def class_correlation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class Matthews correlation, Jaccard index, informedness and markedness."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_correlation_scores"])


def class_curve_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class geometric mean, single-point ROC and PR areas and classification success index."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_curve_scores"])


def class_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class likelihood ratios, diagnostic odds ratio, Yule's Q, lift and information score."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_ratios"])


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class chance agreement, class imbalance and overlap measures."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_balance"])


def class_adjusted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class adjusted geometric mean and adjusted F-score."""
    return message_class_metrics(spark, tables_dir, metrics.GROUPS["class_adjusted_scores"])


def overall_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall accuracy with standard error, 95% interval, losses and no-information rate per message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["overall_accuracy"])


def macro_micro_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro and micro averages of recall, precision and F1, class-averaged ROC areas and class balance accuracy."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["macro_micro_scores"])


def overall_kappa_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohen's kappa, Scott's pi and Bennett's S per coarse matrix message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["overall_kappa_family"])


def gwet_ac1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gwet's first-order agreement coefficient per coarse matrix message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["gwet_ac1"])


def krippendorff_alpha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Krippendorff's nominal alpha between true and predicted labels per coarse matrix message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["krippendorff_alpha"])


def overall_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiclass Matthews correlation per coarse matrix message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["overall_mcc"])


def overall_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared, degrees of freedom, phi squared, Cramer's V and Pearson's C per message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["overall_association"])


def goodman_kruskal_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goodman and Kruskal's lambda in both directions per coarse matrix message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["goodman_kruskal_lambda"])


def adjusted_rand_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted Rand index between true and predicted partitions per coarse matrix message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["adjusted_rand_index"])


def overall_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropies, mutual information, cross entropy and KL divergence in bits per message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["overall_information"])


def overall_cen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall confusion entropy per coarse matrix message."""
    return message_overall_metrics(spark, tables_dir, metrics.GROUPS["overall_cen"])


def metric_report(spark: SparkSession, tables_dir: str, names: Sequence[str] = metrics.DEFAULT_METRICS) -> DataFrame:
    """One record per coarse matrix message with one map column per requested metric."""
    metrics.check_names(names)
    return metrics.metric_report(_rollup_summaries(spark, tables_dir), MESSAGE_KEYS, list(names))


# ---------------------------------------------------------------- labelled dataset


def load_labelled_dataset(spark: SparkSession, tables_dir: str, target: str = "target", output: str | None = None) -> DataFrame:
    """Typed labelled dataset (features as doubles, target normalized), written."""
    records = tables.read_table(spark, tables_dir, tables.WINE_RECORDS)
    labelled.require_target(records, target)
    return publish(spark, labelled.typed_dataset(records, target), "labelled_dataset", output)


def _split(spark: SparkSession, tables_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    records = tables.read_table(spark, tables_dir, tables.WINE_RECORDS)
    return labelled.split_labelled(records, target)


def split_labelled_samples(spark: SparkSession, tables_dir: str, target: str = "target") -> DataFrame:
    """Sample records of the labelled dataset, each published to the sample output."""
    samples, _ = _split(spark, tables_dir, target)
    return publish(spark, samples, "labelled_samples")


def split_labelled_labels(spark: SparkSession, tables_dir: str, target: str = "target") -> DataFrame:
    """Label records of the labelled dataset, each published to the label output."""
    _, labels = _split(spark, tables_dir, target)
    return publish(spark, labels, "labelled_labels")


def train_wine_classifier(
    spark: SparkSession, tables_dir: str, model_id: str = "wine-lr-trained", output: str | None = None
) -> DataFrame:
    """Fit a linear classifier on the labelled dataset, write its coefficients, predict every usable record.

    The fitted model is written in the coefficient-table layout (features
    named as samples carry them) and predictions use the same compiled
    scoring the monitor applies to samples.
    """
    records = tables.read_table(spark, tables_dir, tables.WINE_RECORDS)
    usable = usable_records(labelled.typed_dataset(records), labelled.DATASET_FEATURES)
    coefs = fit_linear_classifier(spark, usable, labelled.DATASET_FEATURES, FEATURES, model_id)
    coefs = publish(spark, coefs, "model_coefficients", output)
    model = LinearModel.from_coefficients(coefs, model_id)
    renamed = usable.select("record_no", *[F.col(d).alias(f) for d, f in zip(labelled.DATASET_FEATURES, FEATURES)])
    return model.predict(renamed, "prediction").select("record_no", "prediction")


# ---------------------------------------------------------------- monitoring reports


def prediction_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each class among true labels and among predictions."""
    return analysis.prediction_mix(outcomes(spark, tables_dir))


def device_daily_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outcome counts and accuracy per producing device."""
    outs = outcomes(spark, tables_dir, sample_cols=["msg_key"])
    return analysis.daily_accuracy(outs, ["msg_key"]).select("msg_key", "day", "n_outcomes", "n_correct", "accuracy")


def compare_models(spark: SparkSession, tables_dir: str, tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Daily accuracy of every model in the coefficient table on the same outcomes.

    All models score each sample in one pass (one column per model) and the
    labels are joined once; the per-model predictions are unpivoted afterwards.
    """
    coefs = tables.read_table(spark, tables_dir, tables.MODEL_COEFFICIENTS)
    ids = model_ids(coefs)
    samples = _clean_samples(spark, tables_dir)
    cols = []
    for i, mid in enumerate(ids):
        model = LinearModel.from_coefficients(coefs, mid)
        samples = model.predict(samples, f"_pred{i}")
        cols.append(f"_pred{i}")
    pairs = pair_labels(samples, _clean_labels(spark, tables_dir), tolerance_seconds, sample_cols=cols)
    stacked = pairs.select(
        "time_stamp",
        "true_label",
        F.explode(F.array(*[F.struct(F.lit(mid).alias("model_id"), F.col(c).alias("prediction")) for mid, c in zip(ids, cols)])).alias("m"),
    ).select("time_stamp", "true_label", "m.model_id", "m.prediction")
    return analysis.daily_accuracy(stacked, ["model_id"]).select("model_id", "day", "n_outcomes", "n_correct", "accuracy")


def feature_drift(spark: SparkSession, tables_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Daily per-class feature means and their shift from the first day, over labelled outcomes."""
    outs = outcomes(spark, tables_dir, model_id, sample_cols=FEATURES)
    return analysis.feature_drift(outs, FEATURES).select(
        "day", "class_label", "feature", "n", "mean", "stddev", "z_shift"
    )


def publish_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delay between window end and publication for partial and coarse matrix messages."""
    cols = ["window_end", "broker_ts"]
    partial = tables.read_table(spark, tables_dir, tables.MATRIX_MESSAGES).select(*cols)
    coarse = tables.read_table(spark, tables_dir, tables.ROLLUP_MESSAGES).select(*cols)
    return analysis.publish_latency(partial, "partials").unionByName(analysis.publish_latency(coarse, "rollups"))


def label_coverage(spark: SparkSession, tables_dir: str, tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Hourly share of clean samples that got at least one label within the tolerance."""
    samples = _clean_samples(spark, tables_dir)
    pairs = pair_labels(samples, _clean_labels(spark, tables_dir), tolerance_seconds)
    return analysis.label_coverage(samples, pairs)


def label_lag_quantiles(spark: SparkSession, tables_dir: str, horizon_hours: float = 24.0) -> DataFrame:
    """Daily approximate quantiles of the delay between samples and labels of the same id."""
    return lags.lag_quantiles(_clean_samples(spark, tables_dir), _clean_labels(spark, tables_dir), horizon_hours * 3600)


SENSITIVITY_RATES = (0.0, 0.05, 0.1, 0.2, 0.3)


def missing_data_sensitivity(
    spark: SparkSession,
    tables_dir: str,
    rates: Sequence[float] = SENSITIVITY_RATES,
    seed: int = 7,
    model_id: str = DEFAULT_MODEL,
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS,
) -> DataFrame:
    """Outcome volume and accuracy when features go missing at several rates.

    Masking touches only features, never the id or time the join uses, so the
    samples are joined to their labels once; each pair is then copied per rate
    (map-side), masked with a draw keyed by its sample, dropped if a feature is
    missing and scored, and the counts aggregate map-side per rate.
    """
    model = _model(spark, tables_dir, model_id)
    pairs = pair_labels(_clean_samples(spark, tables_dir), _clean_labels(spark, tables_dir), tolerance_seconds, sample_cols=FEATURES)
    per_rate = pairs.withColumn("p", F.explode(F.array(*[F.lit(float(r)) for r in rates])))
    masked = mask_features(per_rate, FEATURES, F.col("p"), seed, key="sample_offset")
    keep = F.lit(True)
    for f in FEATURES:
        keep = keep & q(f).isNotNull()
    scored = model.predict(masked.where(keep), "prediction")
    found = analysis.accuracy_by(scored, ["p"]).select("p", "n_outcomes", "accuracy")
    every = spark.range(1).select(F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("p"))
    return every.join(found, "p", "left").fillna(0, "n_outcomes")


def restate_late_labels(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_MODEL,
    window_seconds: int = confusion.COARSE_WINDOW_SECONDS,
    horizon_seconds: int = restatement.HORIZON_SECONDS,
) -> DataFrame:
    """Accuracy of every five-minute window with all labels that came within a day, beside what the monitor saw live."""
    scored = _model(spark, tables_dir, model_id).predict(_clean_samples(spark, tables_dir), "prediction")
    final = restatement.final_outcomes(scored, _clean_labels(spark, tables_dir), horizon_seconds)
    return publish(spark, restatement.restated_accuracy(outcomes(spark, tables_dir, model_id), final, window_seconds), "restated_windows")


def accuracy_change_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when the model has been better or worse at each true label."""
    return changes.change_points(outcomes(spark, tables_dir))


def sliding_accuracy(spark: SparkSession, tables_dir: str, length_seconds: int = 3600, step_seconds: int = 300) -> DataFrame:
    """Accuracy per true label over the last hour, renewed every five minutes."""
    changes.check_sliding(length_seconds, step_seconds)
    return changes.sliding_accuracy(outcomes(spark, tables_dir), length_seconds, step_seconds)


def distinct_sample_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples and different ids per minute, five minutes, hour and day; the minutes' summaries are published for later use."""
    minutes = publish(spark, distinct_ids.id_summaries(_clean_samples(spark, tables_dir)), "sample_id_summaries")
    return distinct_ids.distinct_ids(minutes)


def samples_to_label(spark: SparkSession, tables_dir: str, k: int = 100, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """For each day the ``k`` unlabelled samples that the model is least sure about."""
    scored = labelling.with_margin(_clean_samples(spark, tables_dir), _model(spark, tables_dir, model_id))
    scored = scored.select("msg_offset", "id", "time_stamp", "prediction", "margin")
    return labelling.least_certain(labelling.without_labels(scored, _clean_labels(spark, tables_dir)), k)


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how far the distribution of each live feature is from that in the labelled dataset."""
    samples = _clean_samples(spark, tables_dir).withColumn("day", utc_day(F.col("time_stamp")))
    live = publish(spark, skew.feature_values(samples, {f: f for f in FEATURES}, ["day"]), "live_feature_values")
    records = labelled.typed_dataset(tables.read_table(spark, tables_dir, tables.WINE_RECORDS))
    return skew.distribution_distance(live, skew.feature_values(records, dict(zip(labelled.DATASET_FEATURES, FEATURES))))


def retrain_on_outcomes(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-08T00:00:00Z", model_id: str = "refit", output: str | None = None
) -> DataFrame:
    """Refit the classifier on samples labelled before ``cutoff`` and predict the labelled ones from then on.

    The new model is written as a coefficient table, which the monitor scores with.
    """
    pairs = pair_labels(_clean_samples(spark, tables_dir), _clean_labels(spark, tables_dir), sample_cols=FEATURES)
    pairs = publish(spark, pairs, "labelled_samples")
    coefs = publish(spark, refit_on_outcomes(spark, pairs, FEATURES, cutoff, model_id), "model_coefficients", output)
    later = pairs.where(F.col("time_stamp") >= F.lit(cutoff).cast("timestamp"))
    predicted = LinearModel.from_coefficients(coefs, model_id).predict(later, "prediction")
    return predicted.select("sample_offset", "label_offset", "true_label", "prediction")
