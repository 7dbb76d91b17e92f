"""DataFrame-to-DataFrame operators over bars, reports, listings and ledgers.

* :mod:`~barflow.operators.report`: the daily report and each of its steps.
* :mod:`~barflow.operators.quality`: completeness, repeats, price sanity and late bars.
* :mod:`~barflow.operators.objects`: the object listing against the bars read from it.
* :mod:`~barflow.operators.analytics`: hourly, weekly and monthly reports, rankings, coverage,
  the market calendar and approximate statistics.
* :mod:`~barflow.operators.dimension`: the instrument dimension and its versioned history.
"""
