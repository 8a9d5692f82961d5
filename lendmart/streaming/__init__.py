"""Structured Streaming jobs that keep warehouse tables up to date as files and loan changes arrive.

Late data is never dropped: corrections and redeliveries are handled the same way however late they arrive. The jobs
therefore use no watermarks and store unbounded state in warehouse tables rather than in the executors' state store.
"""
