"""Classification of vehicles as private cars, taxis, freight or buses from their driving behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.measures import parse_measured_speed
from gantrywatch.functions.times import day_of, hour_of, is_weekend, parse_time
from gantrywatch.operators.filters import filter_non_empty
from gantrywatch.scratch import materialize

# Labelled cars whose plate ends in one of these are held out of training to evaluate the model.
HELD_OUT_SUFFIXES = ("0", "1", "2")

# Inclusive hour range for each part of the day.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 9),
    "midday": (10, 15),
    "evening": (16, 19),
    "late": (20, 23),
}

# Higher readings are measurement errors and would skew a car's mean speed.
_MAX_PLAUSIBLE_SPEED = 250


def driving_features(passages: DataFrame) -> DataFrame:
    """Build one row per car with numeric features for its activity, time of travel, monitors visited and speed."""
    speed = parse_measured_speed("speed")
    readings = filter_non_empty(passages, "car").select(
        "car",
        "monitor_id",
        parse_time("action_time").alias("second"),
        F.when(speed <= _MAX_PLAUSIBLE_SPEED, speed).alias("speed"),
    )
    hour = hour_of("second")
    monitor_count = F.approx_count_distinct("monitor_id", rsd=0.15)
    day_count = F.size(F.collect_set(day_of("second")))
    features = {
        "passages": F.count("*"),
        "monitors": monitor_count,
        "passages_per_monitor": F.try_divide(F.count("*"), monitor_count),
        "days": day_count,
        "passages_per_day": F.try_divide(F.count("*"), day_count),
        "hours": F.size(F.collect_set(hour)),
        "weekend": F.avg(is_weekend("second").cast("int")),
        **{
            day_part: F.avg(hour.between(*hour_range).cast("int"))
            for day_part, hour_range in DAY_PARTS.items()
        },
        "mean_speed": F.avg("speed"),
        "top_speed": F.max("speed"),
    }
    return (
        readings.groupBy("car")
        .agg(*(expr.alias(name) for name, expr in features.items()))
        .fillna(0)
    )


def classify_usage(passages: DataFrame, labels: DataFrame, seed: int = 42) -> DataFrame:
    """Train a random forest and return each car with its label, ``held_out`` flag and ``predicted_usage``.

    The prediction is null if the training set is empty.
    """
    features = driving_features(passages)
    is_held_out = F.col("car_usage").isNotNull() & F.right("car", F.lit(1)).isin(
        *HELD_OUT_SUFFIXES
    )
    cars = materialize(
        features.join(labels, "car", "left").withColumn("held_out", is_held_out)
    )
    training = cars.where(F.col("car_usage").isNotNull() & ~F.col("held_out"))
    if training.isEmpty():
        return cars.select(
            "car",
            "car_usage",
            "held_out",
            F.lit(None).cast("string").alias("predicted_usage"),
        )

    indexer = StringIndexer(inputCol="car_usage", outputCol="label").fit(training)
    assembler = VectorAssembler(
        inputCols=features.drop("car").columns, outputCol="features"
    )
    classifier = RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed)
    model = Pipeline(stages=[assembler, classifier]).fit(indexer.transform(training))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_usage", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(cars)).select(
        "car", "car_usage", "held_out", "predicted_usage"
    )


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Return the number of held-out ``cars`` and the prediction accuracy for each label."""
    is_correct = (F.col("predicted_usage") == F.col("car_usage")).cast("int")
    by_label = predictions.where("held_out").groupBy("car_usage")
    return by_label.agg(F.count("*").alias("cars"), F.avg(is_correct).alias("accuracy"))
