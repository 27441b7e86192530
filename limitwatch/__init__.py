"""Measure and audit credit-limit offer campaigns on Apache Spark.

A card issuer mails credit-limit increase offers. Cardholders call in, are approved or declined,
have their limit updated and receive a letter. This library reports on campaign performance and
identifies accounts that were processed incorrectly.
"""

__version__ = "0.1.0"
