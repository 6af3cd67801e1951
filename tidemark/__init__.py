"""tidemark: filings, search, metrics and usage analytics as Spark jobs.

The package turns staged filing files into dated text chunks, keeps lexical
search indexes over them, answers metric questions over a daily price
history through a declarative semantic model, runs whole tables of agent
tool calls as batch jobs and reports metered credit usage.

Layout:

* ``sources``    -- readers and writers for tables, staged files and CSV.
* ``functions``  -- reusable Column expressions (terms, dates, JSON, chunks).
* ``operators``  -- DataFrame -> DataFrame building blocks per domain.
* ``semantic``   -- the stock price semantic model and its query engine.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``plans``      -- runnable jobs: read tables from a folder, compose
  operators and return (or write) the result.
"""

__version__ = "0.1.0"
