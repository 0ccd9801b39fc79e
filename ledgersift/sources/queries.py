"""Jobs that load and export transactions from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.session import new_checkpoint_path
from ledgersift.sources.deliveries import load_delivery
from ledgersift.sources.tables import TRANSACTION_COLUMNS, read_table, read_transfers
from ledgersift.sources.transactions import export_transactions


def load_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV lines, quarantine malformed ones, and return the accepted rows."""
    output_dir = output_dir or new_checkpoint_path(spark, "delivery")
    delivery = load_delivery(
        read_table(spark, data_dir, "transfer_lines"), f"{output_dir}/lines"
    )
    return delivery.accepted.select("line_id", *TRANSACTION_COLUMNS)


def export_transactions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as CSV in timestamp order and return the rows read back from the export."""
    output_dir = output_dir or new_checkpoint_path(spark, "export")
    return export_transactions(
        read_transfers(spark, data_dir), f"{output_dir}/transactions"
    )
