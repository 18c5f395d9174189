"""Directory layout of the tables in a corpus's data folder."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceFolder:
    """Ingestion output paths for one source."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/parquet"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def malformed(self) -> str:
        return f"{self.root}/malformed"


@dataclass(frozen=True)
class DataFolder:
    """Paths of each source's raw tables and of the document tables derived from them."""

    root: str

    def raw(self, source: str) -> SourceFolder:
        return SourceFolder(f"{self.root}/raw/{source}")

    @property
    def documents(self) -> str:
        return f"{self.root}/silver/documents"

    @property
    def ai_documents(self) -> str:
        return f"{self.root}/silver/ai_documents"

    @property
    def focus_documents(self) -> str:
        return f"{self.root}/silver/focus_documents"

    @property
    def tagged_documents(self) -> str:
        return f"{self.root}/silver/tagged_documents"

    @property
    def current_documents(self) -> str:
        return f"{self.root}/silver/current_documents"

    @property
    def nameless_documents(self) -> str:
        return f"{self.root}/silver/nameless_documents"

    @property
    def live_tables(self) -> str:
        return f"{self.root}/silver/live_tables"

    @property
    def report(self) -> str:
        return f"{self.root}/report"
