"""Parse raw logs into structured records: a template catalog, plus each line's template and parameters."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loglode.operators.logs.syslog import filter_long_lines
from loglode.operators.logs.templates import (
    Templates,
    TemplateSettings,
    discover_templates,
)
from loglode.session import run_concurrently
from loglode.sources.files import require_absent
from loglode.sources.text_files import LineSource, load_lines


def structure_logs(
    spark: SparkSession,
    inputs: LineSource,
    output: str,
    settings: TemplateSettings = TemplateSettings(),
) -> Templates:
    """Write ``templates`` as JSON Lines, most frequent first, and ``records`` as Parquet to a new folder.

    Each record has a ``line_id``, a ``template_id`` and the ``parameters`` for its null placeholders, in order.
    """
    require_absent(spark, output)
    templates = discover_templates(
        filter_long_lines(load_lines(spark, inputs, "line_id")), settings
    )
    run_concurrently(
        spark,
        partial(
            templates.catalog.orderBy(F.desc("n_lines"), "template_id").write.json,
            f"{output}/templates",
        ),
        partial(
            templates.lines.select(
                "line_id", "template_id", "parameters"
            ).write.parquet,
            f"{output}/records",
        ),
    )
    return templates
