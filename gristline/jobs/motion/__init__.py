"""Wrist accelerometer samples: class balance, clustering and activity recognition."""
