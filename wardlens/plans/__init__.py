"""Reports over the encounter table.

Each report has the signature ``report(encounters, period, **params)`` and
returns an unrounded, lazy ``DataFrame``. Reports apply the period filter
first, then clean only the columns they read.
"""
