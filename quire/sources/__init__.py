"""Readers that turn raw corpus tables into page tables."""
