"""Entry points that run the typology detectors on the transfers table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.sources.tables import read_transfers
from ledgersift.typologies import bursts, dormancy, layering, outliers


def rolling_rapid_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawal bursts in any 24-hour window and flag those that the daily rule misses."""
    return bursts.detect_rolling_rapid_fire(read_transfers(spark, data_dir))


def split_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reportable daily totals that were split into transfers below the reporting threshold."""
    return bursts.detect_split_transfers(read_transfers(spark, data_dir))


def shared_address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that five or more users paid within 24 hours, a sign of coordination."""
    return bursts.detect_shared_address_bursts(read_transfers(spark, data_dir))


def fifo_fund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match withdrawals to deposits in FIFO order, so that no amount is allocated twice."""
    return layering.fifo_fund_matching(read_transfers(spark, data_dir))


def asset_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material deposits followed within 24 hours by withdrawals in another asset."""
    return layering.asset_switching(read_transfers(spark, data_dir))


def transfer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions far above the user's median amount."""
    return outliers.transfer_outliers(read_transfers(spark, data_dir))


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material amounts moved by accounts that had been dormant for ten days or more."""
    return dormancy.dormant_reactivations(read_transfers(spark, data_dir))
