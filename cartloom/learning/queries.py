"""Machine learning queries over a folder of shop tables.

Models are saved under ``out_dir`` if given, or in a scratch folder kept for the lifetime of the Spark application.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.times import utc_date
from cartloom.learning import item_vectors, propensity, recommender, segments
from cartloom.operators.rows import filter_valid_events
from cartloom.sources.shop import Shop
from cartloom.storage import paths
from cartloom.storage.scratch import materialize
from cartloom.storage.warehouse import Warehouse
