"""foodcomp: a Spark-native food-composition analytics library.

Raw spreadsheet grids of a food-composition database become a star schema of
foods, nutrient definitions and nutrient facts; on top of it sit catalogue
queries, meal nutrition totals, search-alias generation and search, a
data-quality audit, and per-key request metering over API request logs.
Every operator is a function from DataFrames to a DataFrame, so a plan can be
composed and left to Catalyst to optimise.
"""

__version__ = "0.1.0"
