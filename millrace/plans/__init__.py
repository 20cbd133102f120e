"""The jobs, grouped by the data that they work on.

A job is a function of a session and the folder that holds its input, and returns its result. Streaming jobs also take
a ``Run``, and return their stored table once the stream has stopped. Money is summed as whole cents, a null key is a
group of its own, and a record that a device sent twice counts twice unless the job says otherwise.

The ``sql`` folder of each group states what its jobs return as plain DuckDB queries, which the tests compare them with.
"""
