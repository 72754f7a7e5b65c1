"""Distributed building blocks that stay parallel under data skew."""
