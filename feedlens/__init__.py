"""feedlens: Spark jobs that clean and analyse a social-post feed service.

Three related feeds describe each post: ``pin`` (the post), ``geo`` (where and
when it was made) and ``user`` (its author). They arrive as JSON payloads on
message topics and record streams. The package turns those payloads into clean
tables with one set of DataFrame transforms shared by batch jobs and Structured
Streaming, and answers questions over them (leading categories per country,
year and age group, top posters, sign-ups and median follower counts).

Sub-packages:

* ``functions`` - column expressions (parsing counts, timestamps, JSON).
* ``operators`` - DataFrame to DataFrame transforms (cleaning, joins,
  rankings, medians, delivery checks, envelopes).
* ``sources`` - reading and writing messages, archives, tables and databases.
* ``streaming`` - Structured Streaming jobs over the record streams and topics.
* ``plans`` - end-to-end jobs that read a data folder and return results.
"""

__version__ = "0.1.0"
