"""Patient identity consolidation on Spark.

The packages are layered in this order:

``functions``
    Column expressions for text, dates, codes, names, encodings and FHIR elements.
``sources``
    Reading input directories, staging intermediate tables, publishing results.
``operators``
    General-purpose DataFrame operators that handle key skew.
``plans``
    Patient business logic, as DataFrame transformations.
``live``
    Published tables that are updated as files are delivered.
``jobs`` and ``streaming``
    Entry points that take a session and directories; run them with ``python -m idweave``.
"""

__version__ = "0.2.0"
