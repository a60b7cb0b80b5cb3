"""Publication date resolution and data quality checks for stored articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, when

from storyatlas.functions import dates, text


def with_publication_date(articles: DataFrame) -> DataFrame:
    """Add ``publication_date``: the raw ``creation_date`` if valid, else the date of the source folder."""
    return articles.withColumn(
        "publication_date",
        coalesce(
            dates.parse_iso_date("creation_date"),
            dates.parse_folder_date("source_path"),
        ),
    )


def validate(articles: DataFrame) -> DataFrame:
    """Add ``publication_date``, its ``date_source``, the failed checks as ``problems``, and an ``accepted`` flag.

    An article is accepted if it has a body and a date; other failed checks are only reported.
    """
    has_valid_creation_date = dates.parse_iso_date("creation_date").isNotNull()
    has_date = col("publication_date").isNotNull()
    checks = {
        f"no_{name}": text.is_blank(name)
        for name in ("header", "summary", "detail", "link")
    }
    checks["bad_date"] = col("creation_date").isNotNull() & ~has_valid_creation_date
    checks["no_date"] = ~has_date
    return with_publication_date(articles).withColumns(
        {
            "date_source": when(has_valid_creation_date, "column")
            .when(has_date, "folder")
            .otherwise("none"),
            "problems": array_compact(
                array(*(when(condition, name) for name, condition in checks.items()))
            ),
            "accepted": has_date & ~checks["no_detail"],
        }
    )
