"""Command-line interface: ``python -m tallymill JOB INPUT OUTPUT [options]``.

A job's keyword-only parameters become its options, and its docstring becomes its help text.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from enum import Enum
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import (
    csv_exports,
    custom_rules,
    customers,
    deliveries,
    key_profiles,
    models,
    order_files,
    orders,
    partitioning,
    product_joins,
    products,
    purchase_graph,
    revenue,
    reviews,
    run_reports,
    sql_requests,
    store_sales,
    suppliers,
    table_checks,
    words,
)
from tallymill.reporting import log, show_rows
from tallymill.session import configure_shuffle_partitions, start_session
from tallymill.sources.columnar import write_and_reload
from tallymill.streaming import jobs as streams
from tallymill.streaming.sources import is_kafka_source
from tallymill.workspace import overlap, remove_scratch, stored_bytes

Job = Callable[..., DataFrame | None]

JOBS: tuple[Job, ...] = (
    revenue.taxed_revenue_by_country,
    revenue.revenue_by_country_and_category,
    revenue.shared_base_two_outputs,
    revenue.taxed_orders,
    revenue.job_counters,
    revenue.order_amount_bands,
    words.word_count,
    words.words_by_frequency,
    words.word_frequency_parts,
    words.text_files_copy,
    words.text_files_archive,
    words.non_blank_lines,
    words.spaced_words,
    words.normalized_words,
    words.normalized_word_counts,
    words.top_words,
    order_files.order_file_validation,
    order_files.order_line_quarantine,
    order_files.order_records_from_lines,
    order_files.customer_totals_from_lines,
    order_files.csv_orders_to_country_revenue,
    csv_exports.customer_totals_from_csv,
    csv_exports.customer_totals_reconciled,
    csv_exports.csv_to_parquet_overwrite,
    csv_exports.csv_declared_schema_load,
    csv_exports.dept_salary_summary,
    csv_exports.csv_schema_inference,
    deliveries.drifted_deliveries_load,
    orders.typed_order_records,
    orders.distinct_orders,
    orders.payment_due_dates,
    orders.order_units_expand,
    orders.earliest_order,
    orders.orders_sorted_by_amount,
    orders.orders_sorted_by_customer,
    customers.top_customers,
    customers.hot_customer_join,
    customers.customer_order_gaps,
    customers.customer_activity_union,
    customers.ordered_and_reviewed_pairs,
    product_joins.order_product_join,
    product_joins.order_product_join_copartitioned,
    product_joins.order_product_join_bucketed,
    product_joins.bucketed_product_totals,
    product_joins.store_product_buckets,
    product_joins.stored_buckets_joins,
    product_joins.stored_buckets_repeated_joins,
    product_joins.bucket_size_report,
    product_joins.join_execution_report,
    products.product_category_left_join,
    products.product_scorecard,
    suppliers.differently_named_key_join,
    reviews.well_rated_reviews_with_category,
    reviews.review_order_join,
    reviews.review_customer_join,
    reviews.composite_key_join,
    reviews.reviews_to_orc,
    reviews.row_delivery_to_sink,
    store_sales.us_sales_by_category,
    store_sales.hot_key_totals,
    store_sales.inline_lookup_join,
    sql_requests.sql_customer_totals,
    sql_requests.sql_category_lookup_join,
    sql_requests.sql_custom_scalar,
    sql_requests.sql_output_partitions,
    custom_rules.batch_custom_scalar,
    custom_rules.partition_wise_line_measures,
    custom_rules.custom_fold_unit_price,
    custom_rules.product_pack_sizes,
    custom_rules.category_sales_trend,
    partitioning.even_redistribution,
    partitioning.partition_by_customer,
    partitioning.range_partition_by_amount,
    partitioning.filter_and_compact,
    partitioning.input_split_report,
    key_profiles.key_skew_report,
    key_profiles.hot_keys,
    key_profiles.key_load_percentiles,
    key_profiles.join_key_cardinality_estimate,
    key_profiles.shuffle_size_forecast,
    key_profiles.join_explosion_report,
    key_profiles.join_loss_audit,
    table_checks.required_fields_check,
    table_checks.catalog_table_statistics,
    table_checks.catalog_column_statistics,
    table_checks.statistics_planned_join,
    run_reports.scan_pruning_report,
    run_reports.stage_task_metrics_report,
    models.review_rating_classifier,
    models.order_return_forest,
    models.return_model_comparison,
    models.embedding_classifier,
    purchase_graph.purchase_graph_build,
    purchase_graph.purchase_graph_components,
    purchase_graph.purchase_graph_rank,
    streams.stream_topic_append,
    streams.stream_topic_orders,
    streams.stream_taxed_orders,
    streams.stream_word_counts,
    streams.stream_customer_totals,
    streams.stream_revenue_by_country,
)

_INPUT_HELP = {
    "data_dir": "folder that holds the tables as <name>.parquet",
    "folder": "folder of raw files",
    "source": "what the job reads; see its description",
}
_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session and clean up its scratch space afterwards."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    overrides = dict(options.pop("conf"))
    log.addHandler(logging.StreamHandler(sys.stdout))
    log.setLevel(logging.INFO)
    with start_session(f"tallymill {job.__name__}", overrides) as spark:
        configure_shuffle_partitions(
            spark, lambda: 0 if is_kafka_source(source) else stored_bytes(spark, source)
        )
        try:
            run_job(spark, job, source, **options)
        finally:
            remove_scratch(spark)


def run_job(
    spark: SparkSession, job: Job, source: str, output: str, **options: object
) -> None:
    """Run a job and write its result to ``output``, as Parquet unless the job handles its own output."""
    if not is_kafka_source(source) and overlap(spark, source, output):
        raise ValueError(f"the output {output} must lie apart from the input {source}")
    if "output" in inspect.signature(job).parameters:
        job(spark, source, output, **options)
    else:
        show_rows(
            "Leading rows", write_and_reload(job(spark, source, **options), output)
        )
    log.info("Wrote %s", output)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run one of the shop's Spark jobs."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("`", "")
        command = commands.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        _, source_param, *other_params = inspect.signature(job).parameters.values()
        command.add_argument(
            "source",
            metavar=source_param.name.upper(),
            help=_INPUT_HELP[source_param.name],
        )
        command.add_argument(
            "output", metavar="OUTPUT", help="folder for the job's output"
        )
        for param in other_params:
            if param.kind is param.KEYWORD_ONLY and (spec := _get_argument_spec(param)):
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **spec,
                )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _get_argument_spec(param: inspect.Parameter) -> dict | None:
    """Return the ``add_argument`` kwargs for a parameter, or None for types the CLI cannot parse, such as callables."""
    annotation = param.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if param.default is param.empty:
        spec = {"required": True}
    else:
        spec = {"help": f"default: {param.default}"}
    if get_origin(annotation) is Literal:
        return spec | {"choices": get_args(annotation)}
    if annotation == Sequence[str]:
        return spec | {"nargs": "+"}
    if inspect.isclass(annotation) and issubclass(annotation, Enum):
        return spec | {"choices": [member.value for member in annotation]}
    if get_origin(annotation) is UnionType and get_args(annotation)[0] in _PARSERS:
        return spec | {"type": _optional_parser(_PARSERS[get_args(annotation)[0]])}
    return spec | {"type": _PARSERS[annotation]} if annotation in _PARSERS else None


def _optional_parser(parse: Callable[[str], object]) -> Callable[[str], object]:
    def optional(text: str) -> object:
        return None if text.lower() == "none" else parse(text)

    return optional


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
