"""Streaming jobs that incrementally update warehouse tables as the collector's files arrive.

Corrections can arrive years late, so no stream uses a watermark. Per-security state is stored in
warehouse tables rather than in executor memory, and is merged with rules that are independent of
arrival order.
"""
