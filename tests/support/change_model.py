"""Pure-Python reference model that processes change requests one at a time."""

import re
from collections.abc import Iterator
from datetime import date

from tests.support.loader_model import CREW_FIELDS, CatalogModel
from tests.support.tables import DataSet

ENTITY_FIELDS = {
    "movie": ("movie_name", "release_date", *CREW_FIELDS),
    "song": ("song_name", "song_order"),
    "commentary": ("commentary_type", "language", "commentary_text"),
}
ENTITY_TABLES = {"movie": "movies", "song": "songs", "commentary": "commentaries"}
OPERATIONS = ("create", "patch", "delete")


def _is_iso_date(text: str) -> bool:
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text) and date.fromisoformat(text))
    except ValueError:
        return False


def is_invalid(request: dict) -> bool:
    operation, _, entity = request["request_type"].partition("_")
    if operation not in OPERATIONS or entity not in ENTITY_FIELDS:
        return True
    required_fields = [f"{entity}_id"]
    if operation == "create":
        required_fields = (
            ["movie_name"]
            if entity == "movie"
            else ["movie_id", *ENTITY_FIELDS[entity]]
        )
    if any(request[field] is None for field in required_fields):
        return True
    if operation == "delete":
        return False
    if entity == "commentary":
        return any(
            len(request[field] or "") > 50 for field in ENTITY_FIELDS[entity][:2]
        )
    if entity == "song":
        return len(request["song_name"] or "") > 255
    cast_names = request["cast_names"] or []
    names = [
        request["movie_name"],
        *(request[field] for field in CREW_FIELDS),
        *cast_names,
    ]
    has_invalid_date = request["release_date"] is not None and not _is_iso_date(
        request["release_date"]
    )
    return (
        None in cast_names
        or has_invalid_date
        or any(len(name or "") > 255 for name in names)
    )


def _get_claimed_name(catalog: CatalogModel, request: dict) -> dict | None:
    """Return the unique name key that a create or rename would claim, or None if there is none."""
    operation, entity = request["request_type"].split("_")
    if (
        operation == "delete"
        or entity == "commentary"
        or request[f"{entity}_name"] is None
    ):
        return None
    row = request
    if operation == "patch":
        row = catalog.find(
            ENTITY_TABLES[entity], **{f"{entity}_id": request[f"{entity}_id"]}
        )
        if row[f"{entity}_name"] == request[f"{entity}_name"]:
            return None
    if entity == "movie":
        return {"movie_name": request["movie_name"]}
    if row["movie_id"] is None:
        return None
    return {"movie_id": row["movie_id"], "song_name": request["song_name"]}


def _determine_outcome(catalog: CatalogModel, request: dict) -> str:
    if is_invalid(request):
        return "invalid"
    operation, entity = request["request_type"].split("_")
    referenced_entity = "movie" if operation == "create" else entity
    lookup_key = {f"{referenced_entity}_id": request[f"{referenced_entity}_id"]}
    if request["request_type"] != "create_movie" and not catalog.find(
        ENTITY_TABLES[referenced_entity], **lookup_key
    ):
        return "not_found"
    references_song = (
        request["request_type"] == "create_commentary"
        and request["song_id"] is not None
    )
    if references_song and not catalog.find(
        "songs", song_id=request["song_id"], **lookup_key
    ):
        return "wrong_parent"
    claim = _get_claimed_name(catalog, request)
    return (
        "duplicate" if claim and catalog.find(ENTITY_TABLES[entity], **claim) else "ok"
    )


def _cascade_delete(catalog: CatalogModel, id_column: str, row_id: int) -> None:
    if id_column == "movie_id":
        for song in catalog.children("songs", {id_column: row_id}):
            _cascade_delete(catalog, "song_id", song["song_id"])
    for table in ("movies", "movie_cast", "songs", "commentaries"):
        setattr(
            catalog,
            table,
            [row for row in getattr(catalog, table) if row.get(id_column) != row_id],
        )


def _apply_request(catalog: CatalogModel, request: dict) -> None:
    operation, entity = request["request_type"].split("_")
    id_column = f"{entity}_id"
    if operation == "delete":
        _cascade_delete(catalog, id_column, request[id_column])
        return
    values = {field: request[field] for field in ENTITY_FIELDS[entity]}
    if values.get("release_date"):
        values["release_date"] = date.fromisoformat(values["release_date"])
    if operation == "create":
        foreign_keys = {
            "movie": (),
            "song": ("movie_id",),
            "commentary": ("movie_id", "song_id"),
        }[entity]
        row = catalog.add(
            ENTITY_TABLES[entity],
            id_column,
            **{key: request[key] for key in foreign_keys},
            **values,
        )
    else:
        row = catalog.find(ENTITY_TABLES[entity], **{id_column: request[id_column]})
        row.update(
            {field: value for field, value in values.items() if value is not None}
        )
    if entity == "movie" and request["cast_names"] is not None:
        catalog.movie_cast = [
            link for link in catalog.movie_cast if link[id_column] != row[id_column]
        ]
        catalog.link(row[id_column], request["cast_names"])


def get_requests(data: DataSet, *request_types: str) -> list[dict]:
    by_seq = {row["seq"]: row for row in data.rows("change_requests")}
    return [
        row
        for _, row in sorted(by_seq.items())
        if not request_types or row["request_type"] in request_types
    ]


def replay_requests(catalog: CatalogModel, data: DataSet) -> Iterator[tuple[dict, str]]:
    """Apply the requests one at a time, yielding each with its outcome once it has taken effect."""
    for request in get_requests(data):
        outcome = _determine_outcome(catalog, request)
        if outcome == "ok":
            _apply_request(catalog, request)
        yield request, outcome


def run_sequentially(data: DataSet) -> tuple[CatalogModel, dict[int, str]]:
    """Return the catalog and outcomes by ``seq``, validating each request after applying earlier ones."""
    catalog = CatalogModel(data)
    return catalog, {
        request["seq"]: outcome for request, outcome in replay_requests(catalog, data)
    }


def run_as_batch(
    data: DataSet, *request_types: str
) -> tuple[CatalogModel, dict[int, str]]:
    """Return the catalog and outcomes by ``seq``, validating all requests against the initial catalog."""
    catalog = CatalogModel(data)
    outcomes = {}
    first_claimants = {}
    requests = get_requests(data, *request_types)
    for request in requests:
        outcome = _determine_outcome(catalog, request)
        if outcome == "ok" and (claim := _get_claimed_name(catalog, request)):
            operation, entity = request["request_type"].split("_")
            claimant = (
                operation,
                request["seq" if operation == "create" else f"{entity}_id"],
            )
            if first_claimants.setdefault(tuple(claim.items()), claimant) != claimant:
                outcome = "duplicate"
        if outcome == "ok" and request["request_type"].startswith("delete"):
            id_column = request["request_type"].replace("delete_", "") + "_id"
            if (
                first_claimants.setdefault(
                    (id_column, request[id_column]), request["seq"]
                )
                != request["seq"]
            ):
                outcome = "not_found"
        outcomes[request["seq"]] = outcome
    for operation in OPERATIONS:
        for request in requests:
            if outcomes[request["seq"]] == "ok" and request["request_type"].startswith(
                operation
            ):
                _apply_request(catalog, request)
    return catalog, outcomes
