"""Flattening, validation and history queries for the lake of nested harvest documents."""
