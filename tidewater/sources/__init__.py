"""Readers and writers: files, archives, topic-shaped tables and document exports."""
