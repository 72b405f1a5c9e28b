"""starforge: warehouse ETL operators and jobs on Spark DataFrames.

The library turns messy source records into dimensional warehouses:
ingest JSON, CSV trees and HTML pages; clean and flatten text; resolve
names exactly and fuzzily; build star schemas with stable surrogate keys;
keep tables current with merges, change feeds and an error audit; and
report ranked standings and date-expanded facts.  Everything is expressed
with Spark's DataFrame and SQL APIs so Catalyst plans the work.
"""

__version__ = "0.1.0"
