"""Entry point for the end-to-end pipeline: load, build, grant, secure, verify."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.warehouse import access, build
from tillhouse.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "build", "grant", "secure", "verify")


class MissingInput(ValueError):
    """Raised when a selected stage is missing a required input."""


def run_project(
    warehouse: Warehouse,
    lines: DataFrame | None,
    accounts: DataFrame | None,
    stages: Collection[str] = STAGES,
    *,
    strict: bool = False,
) -> None:
    """Run the selected stages in pipeline order, stopping at the first failure.

    Stages share state only through the warehouse, so each can be run independently and rerun with
    the same result. ``load`` requires the delivery's ``lines``; the last three stages require ``accounts``.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; the stages are {', '.join(STAGES)}"
        )
    if lines is None and "load" in stages:
        raise MissingInput("the load stage needs a delivery")
    if accounts is None and set(stages) - {"load", "build"}:
        raise MissingInput("the grant, secure and verify stages need the accounts")

    steps = [
        ("load", partial(build.load_delivery, warehouse, lines, strict=strict)),
        ("build", partial(build.finish_build, warehouse)),
        ("build", partial(build.publish_reports, warehouse)),
        ("grant", partial(access.set_up_access, warehouse, accounts)),
        ("secure", partial(access.roll_out_row_security, warehouse, accounts)),
        ("verify", partial(access.verify_access, warehouse, accounts)),
    ]
    for stage, step in steps:
        if stage in stages:
            log.info("%s: %s", stage, step.func.__name__)
            step()
