"""deskpulse: contact-centre analytics on Apache Spark.

Raw call metrics, support tickets and an HR roster go through raw, clean and
gold layers; every agent is scored from 0 to 100 each day and ranked; reports,
dashboard measures, alerts and forecasts are DataFrame operations over the
result. See README.md for the layout.
"""

__version__ = "0.1.0"
