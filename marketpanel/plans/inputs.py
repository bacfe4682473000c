"""Access to the input tables of one data folder, and the frames several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.functions.windows import series
from marketpanel.operators import indicators as ind
from marketpanel.operators import news
from marketpanel.operators import panel as pn
from marketpanel.operators.frames import CUTOFF
from marketpanel.operators.prepare import clean_bars
from marketpanel.sources.tables import read_table


class Inputs:
    """Lazily read input tables of ``data_dir``: ``Inputs(spark, dir).bars`` etc."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    # ---- shared derived frames

    def clean_bars(self) -> DataFrame:
        return clean_bars(self.table("bars"))

    def companies(self) -> DataFrame:
        return pn.company_dimension(self.table("company_profiles"))

    def market(self) -> DataFrame:
        return pn.market_return(self.table("index_levels"), self.table("sessions"))

    def scored_headlines(self) -> DataFrame:
        return news.keyword_scores(news.clean_headlines(self.table("headlines")))

    def daily_sentiment(self) -> DataFrame:
        return news.daily_sentiment(self.scored_headlines())

    def labelled_bars(self) -> DataFrame:
        """Clean bars with ``daily_return``, ``next_return`` and ``target``."""
        w = series()
        df = ind.padded_returns(self.clean_bars(), spec=w)
        return ind.direction_label(df, spec=w)

    def test_rows(self, cutoff: str = CUTOFF) -> DataFrame:
        """Test-period bars with a return: the rows the baseline rules are scored on."""
        df = self.labelled_bars()
        df = df.where((F.col("date") >= F.lit(cutoff).cast("date")) & F.col("daily_return").isNotNull())
        df = df.join(broadcast_if_small(self.market()), "date", "left")
        return pn.join_company(df, self.companies(), ["sector"])
