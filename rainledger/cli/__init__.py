"""Command-line interface. Exits with 0 on success, 1 if a job or data check failed, 2 on usage errors."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rainledger.cli.arguments import parse_arguments
from rainledger.errors import JobError
from rainledger.session import build_session, build_local_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rainledger").setLevel(options.log_level)
    if spark is None:
        cores = options.local_cores
        spark_conf = dict(options.conf)
        spark = (
            build_local_session(cores, spark_conf)
            if cores
            else build_session(settings=spark_conf)
        )
    try:
        options.command(spark, options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
