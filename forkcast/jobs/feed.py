"""Jobs that download, audit and ingest the paginated feed."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.plans import feed
from forkcast.scratch import materialize, scratch_scope
from forkcast.sources.download import PagedFeed, read_paged_json
from forkcast.sources.pages import few_bodies_at_once
from forkcast.sources.published import Outputs
from forkcast.sources.tables import read_responses, write_table


def ingest(responses: DataFrame, outputs: Outputs) -> DataFrame:
    """Publish ``raw_records`` from complete pulls, along with the ``pull_audit`` and ``bad_responses`` tables."""
    with scratch_scope(responses.sparkSession):
        with few_bodies_at_once(responses.sparkSession):
            decoded_df = materialize(feed.decode_responses(responses), "decoded")
        summaries_df = materialize(feed.summarize_decoded(decoded_df), "responses")
        outputs.publish("bad_responses", feed.bad_responses(summaries_df))
        accepted_pages_df = materialize(feed.taken_pages(summaries_df), "taken-pages")
        audit_df = outputs.publish(
            "pull_audit", feed.audit_pulls(summaries_df, accepted_pages_df)
        )
        return outputs.publish(
            "raw_records",
            feed.number_records(
                decoded_df, feed.filter_usable_pages(accepted_pages_df, audit_df)
            ),
        )


def download_feed(
    spark: SparkSession, source: PagedFeed, out_dir: str | None = None
) -> DataFrame:
    """Download the full feed to a new directory that a refresh can read, and return its records.

    Nothing is written if a page still fails after retries.
    """
    outputs = Outputs(spark, out_dir)
    with scratch_scope(spark):
        write_table(read_paged_json(spark, source), outputs.location.path, "feed_pages")
    return ingest(read_responses(spark, outputs.location.path), outputs)


def ingest_feed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the raw record table from a paginated download's response log. Incomplete pulls yield no records."""
    return ingest(read_responses(spark, data_dir), Outputs(spark, out_dir))


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pull for failed, malformed and missing pages."""
    with few_bodies_at_once(spark):
        summaries_df = materialize(
            feed.summarize_responses(read_responses(spark, data_dir)), "responses"
        )
    return feed.audit_pulls(summaries_df, feed.taken_pages(summaries_df))


def feed_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of the ingested objects to detect drift from the declared schema."""
    return feed.profile_json_keys(read_responses(spark, data_dir))
