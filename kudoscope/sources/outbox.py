"""The outbox table from which the sender reads its requests."""

from datetime import date

from pyspark.sql import DataFrame

from kudoscope import catalog
from kudoscope.catalog import TableSpec
from kudoscope.sources.warehouse import Warehouse

FOLLOW = "follow"
LIST_ADD = "list_add"


class Outbox:
    """The requests for one run date, stored as plain Parquet at `<table>/as_of=D/action=A`.

    Each (run date, action) partition is overwritten independently, so a rerun affects no others.
    """

    def __init__(
        self, warehouse: Warehouse, as_of: date, spec: TableSpec = catalog.OUTBOX
    ) -> None:
        self._table = warehouse.published_table(spec)
        self._as_of = as_of

    def replace(self, action: str, requests_df: DataFrame) -> DataFrame:
        """Overwrite this run's requests for `action` and return them, read back from storage."""
        return self._table.replace(requests_df, self._as_of, action).drop("as_of")

    def read(self) -> DataFrame:
        """Read all requests for this run."""
        return self._table.read(self._as_of).drop("as_of")
