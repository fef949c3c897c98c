"""Readers and writers for schedule feeds, delay reports and report files."""
