"""Tables maintained by Structured Streaming.

Calls can arrive days late and must still be counted, so these streams do not use watermarks. Every stream
resumes from its checkpoint, and every write is idempotent, so a replayed batch is never double-counted.
"""
