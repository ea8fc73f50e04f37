"""Operators that turn raw text, web captures and chat logs into training data."""
