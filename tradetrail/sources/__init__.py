"""Readers that parse raw landing zone responses (index text, JSON, XML, CSV) into typed rows."""
