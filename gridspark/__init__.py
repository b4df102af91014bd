"""gridspark: Spark-native analytics for fleets of electrical distribution feeders.

The package turns raw feeder inputs (circuit text, meter readings, station weather
reports, system-demand pages, heat-event calendars, planner role assignments and
landed forecasts) into planning tables: hourly bus panels, thermal loading, risk
tiers, headroom, what-if scenario summaries and forecast evaluations.

Layout:
  sources/    readers and cleaners of raw landed tables
  functions/  reusable Column expressions (parsing, physics, statistics)
  operators/  DataFrame -> DataFrame operators (network, time series, estimation,
              planning, evaluation, scenarios, forecasting)
  plans/      end-to-end jobs that read a table folder and run operators
  streaming/  Structured Streaming and incremental-merge jobs
"""

__version__ = "0.1.0"
