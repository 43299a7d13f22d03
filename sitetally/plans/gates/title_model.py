"""Predict the staff group for job titles that are missing from the directory."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, lower, trim, when

from sitetally.operators.joins import union_by_name
from sitetally.operators.ordering import number_rows
from sitetally.plans.gates.staff import read_title_directory
from sitetally.sources.raw import Sources

# Hold out every fifth labelled title as a test set, so accuracy can be measured from the output.
_TEST_SPLIT_MODULUS = 5

# Use minimal smoothing: the occupation determines the group, and each occupation has only a few examples.
_SMOOTHING = 0.0001


def split_titles(sources: Sources) -> DataFrame:
    """Return each distinct `title` from the directory and badge holders, with `known_group` and `data_split`."""
    directory_titles = read_title_directory(sources, trim(lower("name")))
    badge_titles = sources.read("badge_holders").select(
        trim(lower("position_name")).alias("title")
    )
    titles = (
        union_by_name(directory_titles, badge_titles.distinct())
        .filter("title != ''")
        .groupBy("title")
        .agg(expr("nullif(max(directory_group), '') AS known_group"))
        .withColumn("known", isnotnull("known_group"))
    )
    numbered = number_rows(titles, "position", ["title"], within=["known"])
    data_split = (
        when(~col("known"), "new")
        .when(col("position") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return numbered.select("title", "known_group", data_split.alias("data_split"))


def fit_title_model(train_df: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on the tokens of `title`. The model adds `predicted_group` and supports standard ML persistence."""
    label_indexer = StringIndexer(
        inputCol="known_group", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        RegexTokenizer(
            inputCol="title",
            outputCol="words",
            pattern=r"(?U)\w+|[^\w ]",
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**15, binary=True
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_group",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict_groups(titles: DataFrame) -> DataFrame:
    """Add `predicted_group` to the output of `split_titles`, fitting the model on the 'train' split only."""
    train_df = titles.filter("data_split = 'train'")
    if train_df.isEmpty():
        return titles.withColumn("predicted_group", lit(None).cast("string"))
    return (
        fit_title_model(train_df)
        .transform(titles)
        .select(*titles.columns, "predicted_group")
    )
