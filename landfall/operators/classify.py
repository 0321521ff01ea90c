"""Learned attributes of items, with Spark ML pipelines trained on the labelled rows.

Text features are hashed term counts of the description plus tagged tokens of
the item's coded attributes; the model is multinomial naive Bayes, which trains
in one distributed aggregation pass (per-class term totals), however large the
table.  Items whose number ends in 0 or 1 are held out from training and used
to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import trim_blank


def held_out(item_no: Column | str) -> Column:
    """Items kept out of training: numbers ending in 0 or 1."""
    c = F.col(item_no) if isinstance(item_no, str) else item_no
    return F.substring(c, -1, 1).isin("0", "1")


def _tag(prefix: str, col: str) -> Column:
    v = F.lower(trim_blank(F.coalesce(F.col(col), F.lit(""))))
    return F.when(v != "", F.concat(F.lit(prefix), F.regexp_replace(v, r"[^\p{L}\p{N}]+", "_")))


def item_text(attributes: tuple[str, ...] = ("product_group_code", "inventory_posting_group",
                                             "gen_prod_posting_group", "base_unit_of_measure")) -> Column:
    """Description words plus one tagged token per coded attribute."""
    return F.concat_ws(" ", F.coalesce(F.col("description"), F.lit("")),
                       *[_tag(f"{a}__", a) for a in attributes])


def _features(num_features: int) -> list:
    return [RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)]


def train_and_predict(items: DataFrame, label: Column, text: Column, num_features: int = 1 << 14,
                      smoothing: float = 0.1):
    """Fit on labelled, not held-out items; predict every item.

    The classes are the distinct labels of the training items (a short list,
    collected to index them).  Returns (predictions, class labels, held-out
    accuracy); predictions keep the input columns and add ``label_text``,
    ``held_out``, ``predicted_text`` (never null) and ``probs`` (one probability
    per class, in class order).
    """
    data = (items.withColumn("label_text", label).withColumn("held_out", held_out("item_no"))
            .withColumn("text", text))
    train = data.where(F.col("label_text").isNotNull() & ~F.col("held_out"))
    labels = sorted(r[0] for r in train.select("label_text").distinct().collect())
    if not labels:
        raise ValueError("no labelled training items")
    classes = F.array(*[F.lit(x) for x in labels])
    indexed = train.withColumn("label_index", (F.array_position(classes, F.col("label_text")) - 1).cast("double"))
    nb = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing, modelType="multinomial",
                    probabilityCol="prob")
    model = Pipeline(stages=[*_features(num_features), nb]).fit(indexed)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(data)
    out = scored.select(*items.columns, "label_text", "held_out",
                        F.element_at(classes, F.col("prediction").cast("int") + 1).alias("predicted_text"),
                        vector_to_array("prob").alias("probs"))
    check = out.where(F.col("held_out") & F.col("label_text").isNotNull())
    acc = check.agg(F.avg((F.col("label_text") == F.col("predicted_text")).cast("double"))).first()[0]
    return out, labels, acc
