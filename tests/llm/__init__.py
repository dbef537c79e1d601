"""Tests for the training-data operators. All texts, chats and personal data here are synthetic."""
