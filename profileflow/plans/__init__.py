"""Jobs over the landed tables: each takes a session and the folder holding the tables.

``landing`` reports on fetch requests and landed answers, ``users`` on the stored
users table, ``topic`` on the change log, and ``paths`` runs the end-to-end
ingest and export paths.
"""
