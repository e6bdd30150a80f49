"""postpulse: sentiment analytics for forum posts on Spark.

Forum posts travel as JSON messages on topics named after their forum. This
package turns listings into messages, stores each post once per id while
recording every message it rejects, and labels post bodies with a lexicon
scorer. The same Column expressions serve live streams and stored tables.

Subpackages:

* ``sources``   - declared schemas, table readers, the topic store, the post table
* ``functions`` - Column -> Column building blocks (JSON, text, sentiment, time)
* ``operators`` - DataFrame -> DataFrame steps (dedup, parse, ingest, paging, listings)
* ``plans``     - batch queries over a folder of tables, one function per query
* ``streaming`` - Structured Streaming jobs over the topic store
"""

__version__ = "0.1.0"
