"""Scans and sinks with declared schemas and staged replacement (``tables``), the
snapshot source of stored page fetches (``snapshots``) and the paced live HTTP source
(``live``)."""
