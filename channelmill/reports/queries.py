"""Queries for the ten standard reports over a data directory's warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from channelmill.sources.dataset import Dataset
