"""Streaming jobs that update tables as files arrive and resume from a checkpoint on restart.

No job sets a watermark: rows can arrive weeks or years late and must still be processed.
"""
