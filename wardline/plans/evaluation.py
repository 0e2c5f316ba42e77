"""Jobs over stored model scores, the labelled set and its split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.decisions import (ARGMAX_RULE, LEGACY_RULE, THRESHOLD_RULE, argmax_class,
                                          threshold_class)
from wardline.functions.timewindow import instant
from wardline.operators import dataset as D
from wardline.operators import evaluation as E
from wardline.operators.calibration import calibrate
from wardline.plans.classification import classifications, set_classifications
from wardline.plans.radiographs import attach_radiographs, attach_to_patients
from wardline.plans.store import batched
from wardline.session import fresh_dir
from wardline.sources.buckets import Store
from wardline.sources.labelled import scan_labelled
from wardline.sources.tables import read_table

DEFAULT_CUTOFF = "2025-07-01T00:00:00Z"
UPLOAD_REFS_EXCLUDE = "xray_set/"


def scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return scan_labelled(read_table(spark, root, "training_images").select("path"))


def labelled_image_scan(spark: SparkSession, root: str) -> DataFrame:
    return labelled(spark, root)


def split_membership(spark: SparkSession, root: str, seed: int = D.DEFAULT_SEED,
                     ratios=D.DEFAULT_RATIOS) -> DataFrame:
    return D.stratified_split(labelled(spark, root), seed, ratios)


def stratified_split(spark: SparkSession, root: str, seed: int = D.DEFAULT_SEED,
                     ratios=D.DEFAULT_RATIOS) -> DataFrame:
    return D.split_counts(split_membership(spark, root, seed, ratios))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return D.class_weights(split_membership(spark, root))


def threshold_decision(spark: SparkSession, root: str) -> DataFrame:
    p = F.col("probabilities")
    return scores(spark, root).select(
        "score_id", "image_ref", "model_version", threshold_class(p).alias("predicted_class"),
        argmax_class(p).alias("argmax_class"), F.lit(THRESHOLD_RULE).alias("decision_rule"))


def _evaluated(spark, root):
    return E.evaluated(scores(spark, root), labelled(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    keys = ["model_version", "rule"]
    return E.dense_confusion(E.rule_predictions(_evaluated(spark, root)), keys)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    keys = ["model_version", "rule"]
    return E.metrics(confusion_matrix(spark, root), keys).select(
        "model_version", "rule", "class", "precision", "recall", "f1", "support", "accuracy",
        "macro_f1")


def calibrate_model_scores(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The temperature that earlier scores of each model version ask for, checked on its later ones."""
    folder = f"{fresh_dir(spark, 'calibration')}/scores"
    # The passes of the fit read these rows again and again.
    _evaluated(spark, root).filter(argmax_class(F.col("probabilities")).isNotNull()).select(
        "model_version", "actual", "scored_at", "probabilities").write.parquet(folder)
    return calibrate(spark.read.parquet(folder), F.lit(instant(cutoff)))


def decision_rule_comparison(spark: SparkSession, root: str) -> DataFrame:
    c = F.col
    wide = E.wide_summary(classification_metrics(spark, root), ["model_version", "rule"])

    def pick(rule, field):
        return F.max(F.when(c("rule") == rule, c(field)))

    out = wide.groupBy("model_version").agg(*[
        pick(rule, field).alias(f"{field}_{suffix}")
        for field in ("accuracy", "macro_f1", "covid_recall")
        for rule, suffix in ((E.THRESHOLD, "threshold"), (ARGMAX_RULE, "argmax"))])
    for field in ("accuracy", "macro_f1", "covid_recall"):
        out = out.withColumn(f"delta_{field}", c(f"{field}_threshold") - c(f"{field}_argmax"))
    return out


def threshold_sweep(spark: SparkSession, root: str, thresholds=E.SWEEP) -> DataFrame:
    return E.sweep(_evaluated(spark, root), thresholds)


def degenerate_model_check(spark: SparkSession, root: str) -> DataFrame:
    c = F.col
    wide = E.wide_summary(classification_metrics(spark, root).filter(c("rule") == E.THRESHOLD),
                          ["model_version"])
    return wide.select("model_version", "macro_f1", "min_recall",
                       ((c("macro_f1") < F.lit(E.MIN_MACRO_F1)) | (c("min_recall") == 0))
                       .alias("degenerate"))


def upload_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores(spark, root).filter(~F.col("image_ref").startswith(UPLOAD_REFS_EXCLUDE))


def set_classification(spark: SparkSession, root: str) -> DataFrame:
    """Latest score per upload key, stored on the radiograph of that key; unmatched keys store nothing."""
    store = Store(spark, fresh_dir(spark, "store"))
    attach_to_patients(store, attach_radiographs(spark, root), "attach")
    rows = store.commit("latest_scores", classify_latest(spark, root), "scores")
    set_classifications(store, rows.filter(F.col("matched")).select(
        F.col("image_ref").alias("object_key"), "predicted_class", "probabilities", "model_version",
        "predicted_at", F.lit(THRESHOLD_RULE).alias("decision_rule")), "scores")
    return classifications(store).select(
        F.col("object_key").alias("image_ref"), F.lit(True).alias("matched"), "predicted_class", "model_version", "predicted_at",
        "probabilities").unionByName(rows.filter(~F.col("matched")))


def classify_latest(spark: SparkSession, root: str,
                    score_rows: DataFrame | None = None) -> DataFrame:
    """Latest score per upload key, matched against attached radiographs (nothing written).

    ``score_rows`` defaults to the stored upload scores; the classification
    of a key is that of its latest row, any model version.
    """
    c = F.col
    rows = score_rows if score_rows is not None else upload_scores(spark, root)
    latest = E.latest_scores(rows, ["image_ref"])
    attached = attach_radiographs(spark, root).filter(c("attached")).select(
        c("object_key").alias("image_ref"), F.lit(True).alias("_m"))
    joined = latest.join(attached, "image_ref", "left").withColumn(
        "matched", F.coalesce(c("_m"), F.lit(False)))

    def if_matched(col):
        return F.when(c("matched"), col)

    return joined.select(
        "image_ref", "matched", if_matched(threshold_class(c("probabilities"))).alias("predicted_class"),
        if_matched(c("model_version")).alias("model_version"),
        if_matched(c("scored_at")).alias("predicted_at"),
        if_matched(c("probabilities")).alias("probabilities"))


def against_diagnoses(radiographs: DataFrame, admissions: DataFrame) -> DataFrame:
    """Radiographs and patients of each predicted class among the patients of each diagnosis category.

    ``radiographs`` has a row per radiograph with patient_external_id and predicted_class. They are counted per patient
    first, so a patient with very many costs one row per class; one without admissions has the category ``none``.
    """
    c = F.col
    counted = radiographs.groupBy("patient_external_id", "predicted_class").agg(F.count("*").alias("n"))
    categories = admissions.select("patient_external_id", "diagnosis_category").distinct()
    cells = counted.join(categories, "patient_external_id", "left").groupBy(
        F.coalesce("diagnosis_category", F.lit("none")).alias("diagnosis_category"), "predicted_class").agg(
        F.sum("n").alias("radiographs"), F.count("*").alias("patients"))
    return cells.withColumn("share", c("radiographs") / F.sum("radiographs").over(Window.partitionBy("diagnosis_category")))


def diagnosis_against_radiographs(spark: SparkSession, root: str) -> DataFrame:
    """Where the model's classes and the patients' coded diagnoses agree, and where they don't."""
    attached = attach_radiographs(spark, root).filter("attached").select(F.col("object_key").alias("image_ref"), "patient_external_id")
    classified = classify_latest(spark, root).filter("matched AND predicted_class IS NOT NULL").select("image_ref", "predicted_class")
    return against_diagnoses(classified.join(attached, "image_ref"), batched(spark, root).stored_admissions())


def stored_classifications(spark: SparkSession, root: str) -> DataFrame:
    """Classifications as written on attached radiographs, with their decision rule."""
    return classify_latest(spark, root).filter(F.col("matched")).withColumn(
        "decision_rule", F.lit(THRESHOLD_RULE))


def classification_lookup(spark: SparkSession, root: str,
                          stored: DataFrame | None = None) -> DataFrame:
    """Stored classification per attached key; a stored row without a rule reads as legacy."""
    stored = stored if stored is not None else stored_classifications(spark, root)
    return stored.select(F.col("image_ref").alias("object_key"), "predicted_class",
                         "model_version", "predicted_at",
                         F.coalesce(F.col("decision_rule"), F.lit(LEGACY_RULE)).alias("decision_rule"))


# ---------------------------------------------------------------- DuckDB SQL
LABELLED_CTE = """labelled AS (
  SELECT path, CASE split_part(path, '/', 2) WHEN 'COVID' THEN 'COVID-19' WHEN 'Normal' THEN 'Normal'
                 WHEN 'Viral Pneumonia' THEN 'Pneumonia' END AS label
  FROM training_images
  WHERE regexp_full_match(path, '[^/]+/[^/]+/[^/]+/[^/]+') AND split_part(path, '/', 3) = 'images'
    AND suffix(split_part(path, '/', 4), '.png')
    AND split_part(path, '/', 2) IN ('COVID', 'Normal', 'Viral Pneumonia'))"""

LABELLED_IMAGE_SCAN_SQL = f"WITH {LABELLED_CTE} SELECT path, label FROM labelled"

_SIZES = f"""{LABELLED_CTE},
sizes AS (SELECT label, count(*) AS n, CAST(round_even(count(*) * 0.8::DOUBLE, 0) AS BIGINT) AS tr,
                 CAST(round_even(count(*) * 0.1::DOUBLE, 0) AS BIGINT) AS va
          FROM labelled GROUP BY label)"""

STRATIFIED_SPLIT_SQL = f"""WITH {_SIZES}
SELECT label, 'train' AS split, tr AS images FROM sizes WHERE tr > 0
UNION ALL SELECT label, 'validation', va FROM sizes WHERE va > 0
UNION ALL SELECT label, 'test', n - tr - va FROM sizes WHERE n - tr - va > 0"""

CLASS_WEIGHTS_SQL = f"""WITH {_SIZES},
b AS (SELECT label, (SELECT sum(tr) FROM sizes WHERE tr > 0)::DOUBLE
                    / ((SELECT count(*) FROM sizes WHERE tr > 0) * tr) AS w
      FROM sizes WHERE tr > 0)
SELECT 'balanced' AS mode, label, w AS weight FROM b
UNION ALL SELECT 'sqrt', label, sqrt(w) / (SELECT avg(sqrt(w)) FROM b) FROM b
UNION ALL SELECT 'none', label, 1.0 FROM b"""

_P = {cls: f"probabilities['{cls}']" for cls in ("Normal", "Pneumonia", "COVID-19")}
_COMPLETE = f"(probabilities IS NOT NULL AND {_P['Normal']} IS NOT NULL AND " \
            f"{_P['Pneumonia']} IS NOT NULL AND {_P['COVID-19']} IS NOT NULL)"


def _threshold_sql(t="0.35::DOUBLE"):
    return (f"CASE WHEN NOT {_COMPLETE} THEN NULL WHEN {_P['COVID-19']} >= {t} THEN 'COVID-19' "
            f"WHEN {_P['Normal']} >= {_P['Pneumonia']} THEN 'Normal' ELSE 'Pneumonia' END")


ARGMAX_SQL = (f"CASE WHEN NOT {_COMPLETE} THEN NULL "
              f"WHEN {_P['Normal']} >= {_P['Pneumonia']} AND {_P['Normal']} >= {_P['COVID-19']} "
              f"THEN 'Normal' WHEN {_P['Pneumonia']} >= {_P['COVID-19']} THEN 'Pneumonia' "
              f"ELSE 'COVID-19' END")

THRESHOLD_DECISION_SQL = f"""
SELECT score_id, image_ref, model_version, {_threshold_sql()} AS predicted_class,
       {ARGMAX_SQL} AS argmax_class, 'covid_threshold_0.35' AS decision_rule
FROM model_scores"""

_EVAL = f"""{LABELLED_CTE},
ev AS (SELECT s.*, l.label AS actual FROM model_scores s JOIN labelled l ON s.image_ref = l.path
       QUALIFY row_number() OVER (PARTITION BY s.image_ref, s.model_version
                                  ORDER BY s.scored_at DESC, s.score_id DESC) = 1),
pred AS (SELECT model_version, 'threshold' AS rule, actual, {_threshold_sql()} AS predicted FROM ev
         UNION ALL SELECT model_version, 'argmax', actual, {ARGMAX_SQL} FROM ev),
grid AS (SELECT v.model_version, r.rule, a.c AS actual, p.c AS predicted
         FROM (SELECT DISTINCT model_version FROM pred WHERE predicted IS NOT NULL) v,
              (VALUES ('threshold'), ('argmax')) r(rule),
              (VALUES ('Normal'), ('Pneumonia'), ('COVID-19')) a(c),
              (VALUES ('Normal'), ('Pneumonia'), ('COVID-19')) p(c)),
cm AS (SELECT g.model_version, g.rule, g.actual, g.predicted, count(x.actual) AS images
       FROM grid g LEFT JOIN pred x ON x.model_version = g.model_version AND x.rule = g.rule
         AND x.actual = g.actual AND x.predicted = g.predicted
       GROUP BY ALL),
per AS (SELECT model_version, rule, c AS class,
          sum(images) FILTER (WHERE actual = c AND predicted = c) AS tp,
          sum(images) FILTER (WHERE predicted = c) AS np, sum(images) FILTER (WHERE actual = c) AS na
        FROM cm, (VALUES ('Normal'), ('Pneumonia'), ('COVID-19')) k(c) GROUP BY ALL),
prf AS (SELECT *, coalesce(tp / nullif(np, 0), 0.0) AS p, coalesce(tp / nullif(na, 0), 0.0) AS r FROM per),
prf2 AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f FROM prf),
overall AS (SELECT model_version, rule,
              coalesce(sum(images) FILTER (WHERE actual = predicted) / nullif(sum(images), 0), 0.0) AS acc,
              sum(images) AS n FROM cm GROUP BY ALL),
macro AS (SELECT model_version, rule, coalesce(avg(f) FILTER (WHERE na + np > 0), 0.0) AS mf
          FROM prf2 GROUP BY ALL),
metrics AS (
  SELECT model_version, rule, class, p AS precision, r AS recall, f AS f1, CAST(na AS BIGINT) AS support,
         NULL::DOUBLE AS accuracy, NULL::DOUBLE AS macro_f1 FROM prf2
  UNION ALL
  SELECT o.model_version, o.rule, 'overall', NULL, NULL, NULL, CAST(o.n AS BIGINT), o.acc, m.mf
  FROM overall o JOIN macro m USING (model_version, rule))"""

CONFUSION_MATRIX_SQL = f"WITH {_EVAL} SELECT * FROM cm"
CLASSIFICATION_METRICS_SQL = f"WITH {_EVAL} SELECT * FROM metrics"

_WIDE = f"""{_EVAL},
wide AS (SELECT model_version, rule,
   max(accuracy) FILTER (WHERE class = 'overall') AS acc,
   max(macro_f1) FILTER (WHERE class = 'overall') AS mf,
   max(recall) FILTER (WHERE class = 'COVID-19') AS cr,
   min(recall) FILTER (WHERE class <> 'overall') AS minr
 FROM metrics GROUP BY ALL)"""

DECISION_RULE_COMPARISON_SQL = f"""WITH {_WIDE}
SELECT t.model_version, t.acc AS accuracy_threshold, a.acc AS accuracy_argmax,
       t.mf AS macro_f1_threshold, a.mf AS macro_f1_argmax,
       t.cr AS covid_recall_threshold, a.cr AS covid_recall_argmax,
       t.acc - a.acc AS delta_accuracy, t.mf - a.mf AS delta_macro_f1, t.cr - a.cr AS delta_covid_recall
FROM wide t JOIN wide a ON t.model_version = a.model_version AND t.rule = 'threshold' AND a.rule = 'argmax'"""

DEGENERATE_MODEL_CHECK_SQL = f"""WITH {_WIDE}
SELECT model_version, mf AS macro_f1, minr AS min_recall, mf < 0.35 OR minr = 0 AS degenerate
FROM wide WHERE rule = 'threshold'"""


def _set_classification_cte():
    from wardline.plans.radiographs import _attached_cte

    return f"""{_attached_cte()},
up AS (SELECT * FROM model_scores WHERE NOT starts_with(image_ref, 'xray_set/')
       QUALIFY row_number() OVER (PARTITION BY image_ref ORDER BY scored_at DESC, score_id DESC) = 1),
sc AS (SELECT up.image_ref, a.object_key IS NOT NULL AS matched, up.*
       FROM up LEFT JOIN (SELECT object_key FROM attached WHERE attached) a ON a.object_key = up.image_ref)"""


SET_CLASSIFICATION_SQL = f"""WITH {_set_classification_cte()}
SELECT image_ref, matched,
       CASE WHEN matched THEN {_threshold_sql()} END AS predicted_class,
       CASE WHEN matched THEN model_version END AS model_version,
       CASE WHEN matched THEN scored_at END AS predicted_at,
       CASE WHEN matched THEN probabilities END AS probabilities
FROM sc"""

CLASSIFICATION_LOOKUP_SQL = f"""WITH {_set_classification_cte()}
SELECT image_ref AS object_key, {_threshold_sql()} AS predicted_class, model_version,
       scored_at AS predicted_at, 'covid_threshold_0.35' AS decision_rule
FROM sc WHERE matched"""

DIAGNOSIS_AGAINST_RADIOGRAPHS_SQL = f"""WITH {_set_classification_cte()},
seen AS (SELECT a.patient_external_id, {_threshold_sql()} AS predicted_class
         FROM sc JOIN attached a ON a.object_key = sc.image_ref WHERE matched),
coded AS (SELECT DISTINCT patient_external_id, diagnosis_category FROM store_a),
cells AS (SELECT coalesce(diagnosis_category, 'none') AS diagnosis_category, predicted_class, count(*) AS radiographs,
            count(DISTINCT patient_external_id) AS patients
          FROM seen LEFT JOIN coded USING (patient_external_id) WHERE predicted_class IS NOT NULL GROUP BY ALL)
SELECT *, radiographs / sum(radiographs) OVER (PARTITION BY diagnosis_category) AS share FROM cells"""

THRESHOLD_SWEEP_SQL = f"""WITH {_EVAL},
th AS (SELECT unnest([0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50]::DOUBLE[]) AS t),
sp AS (SELECT ev.model_version, th.t, ev.actual, {_threshold_sql('th.t')} AS predicted
       FROM ev JOIN th ON true),
sp2 AS (SELECT * FROM sp WHERE predicted IS NOT NULL),
sper AS (SELECT model_version, t, k.c AS class,
           count(*) FILTER (WHERE actual = k.c AND predicted = k.c) AS tp,
           count(*) FILTER (WHERE predicted = k.c) AS np, count(*) FILTER (WHERE actual = k.c) AS na
         FROM sp2 JOIN (VALUES ('Normal'), ('Pneumonia'), ('COVID-19')) k(c) ON true GROUP BY ALL),
sprf AS (SELECT *, coalesce(tp / nullif(np, 0), 0.0) AS p, coalesce(tp / nullif(na, 0), 0.0) AS r FROM sper),
sprf2 AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f FROM sprf),
sall AS (SELECT model_version, t, coalesce(count(*) FILTER (WHERE actual = predicted) / nullif(count(*), 0), 0.0)
           AS accuracy FROM sp2 GROUP BY ALL),
swide AS (SELECT s.model_version, s.t AS threshold, a.accuracy,
            coalesce(avg(s.f) FILTER (WHERE s.na + s.np > 0), 0.0) AS macro_f1,
            max(s.r) FILTER (WHERE s.class = 'COVID-19') AS covid_recall,
            max(s.p) FILTER (WHERE s.class = 'COVID-19') AS covid_precision,
            max(s.r) FILTER (WHERE s.class = 'Normal') AS normal_recall
          FROM sprf2 s JOIN sall a ON a.model_version = s.model_version AND a.t = s.t
          GROUP BY s.model_version, s.t, a.accuracy),
base AS (SELECT model_version, max(macro_f1) FILTER (WHERE class = 'overall') AS bf1,
                max(recall) FILTER (WHERE class = 'Normal') AS bnr
         FROM metrics WHERE rule = 'argmax' GROUP BY model_version),
pick AS (SELECT w.model_version, w.threshold FROM swide w JOIN base b USING (model_version)
         WHERE w.macro_f1 > b.bf1 AND w.covid_precision > 0.75 AND w.normal_recall >= b.bnr - 0.05
         QUALIFY row_number() OVER (PARTITION BY w.model_version
                                    ORDER BY w.covid_recall DESC, w.threshold) = 1)
SELECT w.*, p.threshold IS NOT NULL AS selected
FROM swide w LEFT JOIN pick p ON p.model_version = w.model_version AND p.threshold = w.threshold"""
