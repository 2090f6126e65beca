"""tallyfold: batch and streaming analytics on Spark for two kinds of raw data.

* Wide one-minute price bars of three euro currency pairs, delivered as raw
  comma-separated quote lines and as a loaded catalog table (``market.forex``).
* Plain text files and ordered key/value records, for word counting and
  generic grouping.

Every operator is a DataFrame transformation that Spark plans and runs; the
package never collects data to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
