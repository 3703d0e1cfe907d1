"""panelspark: Spark jobs for bank-lending panel data.

Raw vendor and public extracts are cleaned into stage tables, merged into a
loan x bank x year panel, and analysed with descriptive statistics and
fixed-effects least-squares and two-stage least-squares regressions with
cluster-robust errors.  Every pass over rows runs on Spark; only small moment
matrices reach the driver.
"""

__version__ = "0.1.0"
