"""Streaming jobs that incrementally update a keyed table. Each returns the table's current snapshot.

Messages can arrive weeks late and must still be counted, so windows and episodes cannot be closed by a watermark.
Instead, each batch is reduced to partial aggregates, which can be merged into the table in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from storyatlas.execution import materialize
from storyatlas.operators import messages, places, terms
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.scraped_csv import WHOLE_FILE_RECORD_NO
from storyatlas.sources.store import Dataset
from storyatlas.streaming.receiver import Receiver

_DAY_MICROS = 24 * 60 * 60 * 1_000_000
_UTC_DAY = f"date_from_unix_date(int(floor(unix_micros(sent_at) / {_DAY_MICROS})))"
_HEALTH_COUNTS = (
    "messages",
    "redeliveries",
    "undecodable",
    "rejected_payloads",
    "bad_records",
    "articles",
)


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "focus_location").agg(
        expr("sum(articles) AS articles")
    )


def _keep_latest(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("link")
        .agg(
            expr(
                "max(struct(sent_at, message_id, record_no, header, focus_location)) AS latest"
            ),
            expr("sum(versions) AS versions"),
            expr("min(first_sent_at) AS first_sent_at"),
        )
        .select("link", "latest.*", "versions", "first_sent_at")
    )


def _merge_episodes(spans: DataFrame) -> DataFrame:
    """Merge each place's time spans that are at most 24 hours apart. A batch adds at most one per place and day."""
    window_spec = "PARTITION BY focus_location ORDER BY first_sent_at"
    max_previous_end = f"max(unix_micros(last_sent_at)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*",
            f"unix_micros(first_sent_at) - {max_previous_end} > {_DAY_MICROS} AS follows_gap",
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS episode")
        .groupBy("focus_location", "episode")
        .agg(
            expr("min(first_sent_at) AS first_sent_at"),
            expr("max(last_sent_at) AS last_sent_at"),
            expr("sum(articles) AS articles"),
        )
    )


def _merge_frequencies(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        expr("sum(df) AS df"), expr("min(first_sent_at) AS first_sent_at")
    )


def _merge_health_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("sent_day").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _HEALTH_COUNTS)
    )


WINDOW_COUNTS = Dataset(
    "window_counts",
    "window_start timestamp, window_end timestamp, focus_location string, articles bigint",
    merge=_merge_window_counts,
)
LATEST = Dataset(
    "latest",
    "link string, message_id bigint, record_no int, sent_at timestamp, header string, focus_location string, "
    "versions bigint, first_sent_at timestamp",
    merge=_keep_latest,
)
UNLINKED = Dataset(
    "unlinked",
    "message_id bigint, record_no int, sent_at timestamp, header string, detail string",
)
EPISODES = Dataset(
    "episodes",
    "focus_location string, first_sent_at timestamp, last_sent_at timestamp, articles bigint",
    merge=_merge_episodes,
)
# Every article counts towards the empty term, so its document frequency equals the corpus size.
FREQUENCIES = Dataset(
    "frequencies",
    "term string, df bigint, first_sent_at timestamp",
    merge=_merge_frequencies,
)
HEALTH = Dataset(
    "health",
    "sent_day date, " + ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS),
    merge=_merge_health_counts,
)


def count_place_windows(
    receiver: Receiver,
    gazetteer: Gazetteer,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count articles per place in sliding windows over ``sent_at``, aligned to midnight UTC."""

    def compute_partial_counts(articles_df: DataFrame) -> dict[Dataset, DataFrame]:
        located_df = places.filter_located_articles(articles_df, gazetteer)
        windowed_df = located_df.select(
            "focus_location", window("sent_at", window_duration, slide_duration)
        )
        return {
            WINDOW_COUNTS: windowed_df.selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "focus_location",
                "1L AS articles",
            )
        }

    return receiver.process_articles(compute_partial_counts).read(WINDOW_COUNTS)


def upsert_latest_by_link(receiver: Receiver, gazetteer: Gazetteer) -> DataFrame:
    """Upsert the most recently sent version of each link, with its location. Articles without a link go to ``unlinked``."""

    def build_versions(articles_df: DataFrame) -> dict[Dataset, DataFrame]:
        linked_df = places.with_focus_location(
            articles_df.filter("link IS NOT NULL"), gazetteer
        )
        return {
            LATEST: linked_df.selectExpr(
                "*", "1L AS versions", "sent_at AS first_sent_at"
            ),
            UNLINKED: articles_df.filter("link IS NULL"),
        }

    return receiver.process_articles(build_versions).read(LATEST)


def sessionize_place_episodes(receiver: Receiver, gazetteer: Gazetteer) -> DataFrame:
    """Sessionize each place's articles into episodes, split at gaps over 24 hours. A late article may merge two."""

    def compute_daily_spans(articles_df: DataFrame) -> dict[Dataset, DataFrame]:
        daily_groups = places.filter_located_articles(articles_df, gazetteer).groupBy(
            "focus_location", expr(_UTC_DAY)
        )
        return {
            EPISODES: daily_groups.agg(
                expr("min(sent_at) AS first_sent_at"),
                expr("max(sent_at) AS last_sent_at"),
                expr("count(*) AS articles"),
            )
        }

    return receiver.process_articles(compute_daily_spans).read(EPISODES)


def term_vocabulary(
    receiver: Receiver, lexicon: Lexicon, max_df_percent: int = 90
) -> DataFrame:
    """Update each term's document frequency, and derive ``idf`` and ``too_common`` from the current counts."""

    def compute_partial_counts(articles_df: DataFrame) -> dict[Dataset, DataFrame]:
        article_terms_df = terms.build_term_bags(
            articles_df, lexicon, key="sent_at"
        ).select("sent_at", terms.distinct_terms())
        return {
            FREQUENCIES: article_terms_df.selectExpr(
                "term", "1L AS df", "sent_at AS first_sent_at"
            )
        }

    frequencies_df = receiver.process_articles(compute_partial_counts).read(FREQUENCIES)
    num_articles = (
        frequencies_df.filter("term = ''").selectExpr("coalesce(sum(df), 0)").first()[0]
    )
    return frequencies_df.filter("term != ''").selectExpr(
        "*",
        f"{terms.idf('df', num_articles)} AS idf",
        f"df * 100 > {num_articles * max_df_percent} AS too_common",
    )


def track_feed_health(receiver: Receiver) -> DataFrame:
    """Count messages, redeliveries, parsed articles and parse failures per UTC day of ``sent_at``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = materialize(
            batch_df.selectExpr(
                f"{_UTC_DAY} AS sent_day", "deliveries", "is_new", "msg_value"
            )
        )
        delivery_counts_df = messages_df.selectExpr(
            "sent_day",
            "int(is_new) AS messages",
            "deliveries - messages AS redeliveries",
        )
        parse_counts_df = messages.parse_messages(
            messages_df.filter("is_new")
        ).selectExpr(
            "sent_day",
            "int(reason IN ('empty_file', 'bad_header')) AS rejected_payloads",
            f"int(record_no = {WHOLE_FILE_RECORD_NO}) - rejected_payloads AS undecodable",
            f"int(record_no != {WHOLE_FILE_RECORD_NO} AND reason IS NOT NULL) AS bad_records",
            "int(reason IS NULL) AS articles",
        )
        receiver.commit(
            {
                HEALTH: delivery_counts_df.unionByName(
                    parse_counts_df, allowMissingColumns=True
                )
            },
            batch_id,
        )

    receiver.run(process_batch)
    return receiver.store().read(HEALTH)
