"""Scans of exported text lines and writers of result folders."""
