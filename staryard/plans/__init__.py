"""Composed jobs: build, audit and publish the marts, and the flagship report."""
