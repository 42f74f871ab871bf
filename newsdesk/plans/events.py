"""Event coding: parsed lead sentences to dated (source, target, CAMEO code) events.

The coder runs as table jobs:

1. sentences: lead sentences left after discards, with the upper-cased words
   (``tokens``), noun phrases and clauses of their parses;
2. mentions: dictionary actor and role phrases found by an n-gram equi-join,
   kept longest-first left to right, each owned by its nearest noun phrase,
   actors coded as of the story date;
3. noun-phrase codes: per sentence, each noun phrase's codes from its own
   mentions, or from its parts (compounds, "X from Y");
4. clauses: one row per verb phrase with verb, particle, voice, negation,
   subject, object, prepositional phrases and enclosing clause;
5. verb codes from the verb dictionary, overridden by patterns;
6. roles: source and target by voice; pronouns resolved to clause subjects;
7. composition: verb chains ("planned to aid"), negation and reported
   speech ("A said B attacked C") through small code tables;
8. dyads: one event per source and target; cooperation without a target
   pairs up the members of a compound subject.

Noun phrases and clauses are found while the parses are read, for whole
batches of sentences at once. Later steps never walk a tree again; dictionary
steps are equi-joins against small lexicons.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.functions.clauses import AUXILIARY_BE, AUXILIARY_OTHER, CODING_PARTS, PERSONAL_PRONOUNS, REFLEXIVE_PRONOUNS
from newsdesk.functions.parse_trees import TREE_PARTS, let, sentence_tree
from newsdesk.operators.lexicons import actor_lexicon, agent_lexicon
from newsdesk.operators.phrases import LEXICON_BROADCAST_ROWS, leftmost_longest, match_all
from newsdesk.operators.relational import broadcast_if_small
from newsdesk.operators.syntax import child_ids, children, first_child, label_of, word_upper
from newsdesk.plans.articles import (
    LEAD, discard_sentences, discard_stories, lead_sentences, role_at_date, roles_by_phrase, sentences_of,
)
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

KEYS = ["doc_id", "sent_pos"]

# Prepositions that introduce the source, or the target, of a passive clause.
PASSIVE_SOURCE_PREPS = ["BY", "FROM", "IN"]
PASSIVE_TARGET_PREPS = ["AT", "AGAINST", "INTO", "TOWARDS"]
# Code families (first two digits) of cooperation verbs, paired up for compound subjects.
COOPERATION_FAMILIES = ["03", "04", "05", "06"]

NO_ACTOR = "---"


# ---------------------------------------------------------------- inputs


def parsed_sentences(sentences: DataFrame, parts: Mapping[str, tuple] = TREE_PARTS | CODING_PARTS) -> DataFrame:
    """Sentences with the given parts of their parses: ``nodes`` (constituents), ``kids``, ``tokens`` (upper-case
    leaf words), ``token_np`` (nearest noun phrase above each word), ``noun_phrases`` and ``clauses``.
    Sentences whose parse is missing or unbalanced are left out.
    """
    return (sentences.where(F.col("parse_sentence").isNotNull())
            .withColumn("_tree", sentence_tree("parse_sentence", parts)).where(F.col("_tree.size") > 0)
            .withColumns({part: F.col(f"_tree.{part}") for part in parts}).drop("_tree"))


def coding_sentences(sentences: DataFrame, discards: DataFrame, lead: int = LEAD,
                     parts: Mapping[str, tuple] = CODING_PARTS) -> DataFrame:
    """Lead sentences that remain after discards, parsed for coding."""
    return parsed_sentences(discard_sentences(lead_sentences(sentences, lead), discards), parts)


def written_parses(sentences: DataFrame, discards: DataFrame, lead: int = LEAD) -> DataFrame:
    """:func:`coding_sentences` written out, with the columns that the coding steps read."""
    return materialize(coding_sentences(sentences, discards, lead).select(
        *KEYS, "batch", "story_date", *CODING_PARTS), "parsed-sentences")


# ---------------------------------------------------------------- mentions


def actor_and_agent_lexicon(actors: DataFrame, agents: DataFrame) -> DataFrame:
    """``(phrase, kind, role, affix)``: actor phrases and role nouns in one table."""
    actor_phrases = (actor_lexicon(actors).select("phrase").distinct()
                     .select("phrase", F.lit("actor").alias("kind"), F.lit(None).cast("string").alias("role"),
                             F.lit(None).cast("string").alias("affix")))
    agent_phrases = agent_lexicon(agents).select("phrase", F.lit("agent").alias("kind"), "role",
                                                 F.col("kind").alias("affix"))
    return actor_phrases.unionByName(agent_phrases)


def tag_actor_mentions(parsed: DataFrame, actors: DataFrame, agents: DataFrame) -> DataFrame:
    """Dictionary hits per noun phrase: longest match first, actors beating roles.

    Returns ``doc_id, sent_pos, np_id, start, n_tokens, phrase, kind, code,
    affix``; ``code`` is the actor's code on the story date, or the role.
    A hit has to lie within one noun phrase; one that spans two gives way to
    a shorter one that doesn't.
    """
    lexicon = actor_and_agent_lexicon(actors, agents)
    hits = match_all(parsed, [*KEYS, "story_date", "token_np"], "tokens", lexicon, lexicon_cols=["kind", "role", "affix"])
    within = (hits.withColumn("np_id", F.try_element_at("token_np", F.col("start")))
              .where(F.col("np_id").isNotNull()
                     & (F.col("np_id") == F.try_element_at("token_np", F.col("start") + F.col("n_tokens") - 1)))
              .drop("token_np"))
    placed = leftmost_longest(within, KEYS, rank=["kind", "phrase"])
    roles = broadcast_if_small(roles_by_phrase(actors), LEXICON_BROADCAST_ROWS)
    code = F.when(F.col("kind") == "agent", F.col("role")).otherwise(role_at_date(F.col("roles"), F.col("story_date")))
    return placed.join(roles, "phrase", "left").select(
        *KEYS, "np_id", "start", "n_tokens", "phrase", "kind", code.alias("code"), "affix")


def compose_code(actor: Column, roles: Column) -> Column:
    """An actor code with its role codes: suffix roles appended, prefix roles put in front.

    A role already inside the code is not added again; ``PPL`` is dropped
    when there are other roles; without an actor the code starts with ``---``.
    """
    several = F.size(roles) > 1
    kept = F.filter(roles, lambda r: ~(several & (r["code"] == "PPL")))
    base = F.coalesce(actor, F.lit(NO_ACTOR))
    with_suffix = F.aggregate(
        F.filter(kept, lambda r: F.coalesce(r["affix"], F.lit("suffix")) != "prefix"), base,
        lambda acc, r: F.when(F.instr(acc, r["code"]) > 0, acc).otherwise(F.concat(acc, r["code"])))
    return F.aggregate(
        F.filter(kept, lambda r: r["affix"] == "prefix"), with_suffix,
        lambda acc, r: F.when(F.instr(acc, r["code"]) > 0, acc).otherwise(F.concat(r["code"], acc)))


def phrase_codes(phrase: Column) -> Column:
    """The codes of one noun phrase from its ``own`` mentions and the codes of the phrases inside it, nearest first."""
    nested = F.concat(phrase["parts"], phrase["further"])
    with_actor = F.filter(F.transform(nested, lambda codes: F.filter(codes, lambda c: ~c.contains(NO_ACTOR))),
                          lambda codes: F.size(codes) > 0)
    actors = (F.when(F.size(phrase["own"]["actors"]) > 0, phrase["own"]["actors"])
              .otherwise(F.coalesce(F.try_element_at(with_actor, F.lit(1)), F.array(F.lit(None).cast("string")))))
    open_role = F.try_element_at(F.filter(F.flatten(nested), lambda c: c.contains(NO_ACTOR)), F.lit(1))

    def complete(p: Column) -> Column:
        role = F.replace(p["open_role"], F.lit(NO_ACTOR), F.lit(""))
        joined = F.when(p["actor"].contains(role), p["actor"]).otherwise(
            F.replace(p["open_role"], F.lit(NO_ACTOR), p["actor"]))
        return F.coalesce(F.when(p["open_role"].isNull(), p["actor"]).otherwise(joined), p["open_role"])

    codes = F.transform(actors, lambda actor: F.when(
        F.size(phrase["own"]["roles"]) > 0, compose_code(actor, phrase["own"]["roles"])).otherwise(
        let(F.struct(actor.alias("actor"), open_role.alias("open_role")), complete)))
    unnamed = phrase["own"].isNull() & (F.size(F.flatten(nested)) == 0)
    return (F.when(unnamed, F.array().cast("array<string>"))
            .when(phrase["own"].isNull() & phrase["compound"], F.flatten(phrase["parts"]))
            .otherwise(F.array_distinct(F.array_compact(codes))))


def own_codes(mentions: DataFrame) -> DataFrame:
    """Per sentence: ``own``, a map from noun phrase to its actor codes, in order, and its roles."""
    per_np = mentions.groupBy(*KEYS, "np_id").agg(
        F.array_sort(F.collect_list(F.when((F.col("kind") == "actor") & F.col("code").isNotNull(),
                                           F.struct("start", "code")))).alias("a"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "agent", F.struct("start", "code", "affix"))))
        .alias("roles"))
    entry = F.struct(F.array_distinct(F.transform("a", lambda x: x["code"])).alias("actors"),
                     F.transform("roles", lambda r: F.struct(r["code"].alias("code"), r["affix"].alias("affix")))
                     .alias("roles"))
    known = per_np.where((F.size("a") > 0) | (F.size("roles") > 0))
    return known.groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(F.struct("np_id", entry))).alias("own"))


def noun_phrase_codes(parsed: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add ``np_codes``: a map from every noun phrase of the sentence to its actor codes.

    Actor and role are each taken from the nearest level that has one: the
    phrase's own mentions, then the noun phrases inside it, those of its
    prepositional phrases, and the objects of its verb phrases ("Norland's
    minister", "the minister of Norland"). A role that has found its actor
    stays with it. A compound (``X and Y``) without own mentions takes all its
    parts' codes. Phrases are solved deepest first inside the row.
    """
    with_own = parsed.join(own_codes(mentions), KEYS, "left").withColumn(
        "own", F.coalesce("own", F.create_map().cast("map<int,struct<actors:array<string>,roles:array<struct<code:string,affix:string>>>>")))

    def codes_for(solved: Column, phrase: Column) -> Column:
        def codes_of(places: Column) -> Column:
            return F.transform(places, lambda i: F.element_at(solved, i))

        return let(F.struct(F.try_element_at(F.col("own"), phrase["np_id"]).alias("own"), codes_of(phrase["parts"]).alias("parts"),
                            codes_of(phrase["further"]).alias("further"), phrase["compound"].alias("compound")), phrase_codes)

    solved = F.aggregate("noun_phrases", F.array().cast("array<array<string>>"),
                         lambda acc, phrase: F.concat(acc, F.array(codes_for(acc, phrase))))
    return with_own.withColumn("np_codes", F.map_from_arrays("noun_phrases.np_id", solved)).drop("own")


# ---------------------------------------------------------------- clauses


def clause_rows(parsed: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per verb phrase that carries its own verb (auxiliary chains are folded in).

    ``passive`` is a participle under a form of BE; ``negated`` is a NOT
    anywhere in the auxiliary chain; ``subject_np`` is the noun phrase
    before the chain in its clause, null for infinitives, which take the
    subject of ``parent_clause``: ``own_subject`` is the one found that way.
    Each row also has the ``carried`` columns of its sentence.
    """
    return parsed.select(*KEYS, *carried, F.explode("clauses").alias("c")).select(*KEYS, *carried, "c.*")


def clause_table(parsed: DataFrame) -> DataFrame:
    """Clause rows with the prepositional phrases flattened to their prepositions."""
    return clause_rows(parsed).withColumn("preps", F.transform("pps", lambda p: p["prep"])).drop(
        "pps", "phrases", "own_subject", "outer_subject")


# ---------------------------------------------------------------- verbs


def verb_lexicon(verbs: DataFrame) -> DataFrame:
    """One row per inflected form and particle: class, active and passive codes.

    A form without its own code takes its class's code; a null passive code
    means the active one. A repeated form keeps its first entry.
    """
    active = F.coalesce("active_code", "class_code")
    rows = verbs.select("entry_no", "verb_class", F.explode(F.array_distinct("forms")).alias("form"),
                        F.upper(F.trim("particle")).alias("particle"), active.alias("active_code"),
                        F.coalesce("passive_code", active).alias("passive_code"))
    w = Window.partitionBy("form", "particle").orderBy("entry_no")
    return (rows.withColumn("form", F.upper(F.trim("form")))
            .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))


def code_verbs(clauses: DataFrame, verbs: DataFrame) -> DataFrame:
    """Add ``verb_class`` and ``code``: the verb's code for its voice, particle verbs first.

    A particle entry gives its code when the clause has that particle, or a
    prepositional phrase starting with it; without it the verb keeps only
    its class.
    """
    entry = F.struct(F.col("particle").isNull().alias("plain"), F.col("entry_no").isNull().alias("unnumbered"), "entry_no",
                     "verb_class", F.col("particle").alias("lex_particle"), "active_code", "passive_code")
    lex = verb_lexicon(verbs).groupBy("form").agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    preps = F.transform("pps", lambda p: p["prep"])

    def fits(e: Column) -> Column:
        return e["plain"] | (e["lex_particle"] == F.col("particle")) | F.array_contains(F.col("_preps"), e["lex_particle"])

    first = F.try_element_at(F.filter("_entries", fits), F.lit(1))
    return (clauses.join(broadcast_if_small(lex, LEXICON_BROADCAST_ROWS), clauses["verb"] == lex["form"], "left")
            .withColumn("_preps", preps).withColumn("_fit", first)
            .withColumn("_entry", F.coalesce("_fit", F.try_element_at("_entries", F.lit(1))))
            .withColumns({"verb_class": F.col("_entry.verb_class"), "lex_particle": F.col("_entry.lex_particle"),
                          "code": F.when(F.col("passive"), F.col("_fit.passive_code")).otherwise(F.col("_fit.active_code"))})
            .drop("form", "_entries", "_preps", "_fit", "_entry"))


def pattern_lexicon(patterns: DataFrame, synsets: DataFrame) -> DataFrame:
    """One row per verb class: its patterns, those with the most slots first, then by id.

    A slot head that names a synonym set stands for the set's members; a
    slot with head ``+`` holds the event's target.
    """
    sets = synsets.groupBy(F.col("name").alias("head")).agg(F.flatten(F.collect_set("members")).alias("members"))
    slots = (patterns.dropDuplicates(["pattern_id"])
             .select("pattern_id", "verb_class", F.col("code").alias("p_code"), F.posexplode("slots").alias("pos", "s"))
             .select("pattern_id", "verb_class", "p_code", "pos", "s.*").join(sets, "head", "left"))
    slot = F.struct("pos", "side", "prep", (F.col("head") == "+").alias("is_target"),
                    F.coalesce("members", F.array("head")).alias("heads"),
                    F.coalesce("modifiers", F.array().cast("array<string>")).alias("modifiers"))
    whole = slots.groupBy("pattern_id", "verb_class", "p_code").agg(F.collect_list(slot).alias("slots"))
    ranked = F.struct((-F.size("slots")).alias("rank"), "pattern_id", F.col("p_code").alias("code"), "slots")
    return whole.groupBy("verb_class").agg(F.sort_array(F.collect_list(ranked)).alias("patterns"))


def _meets(phrase: Column, slot: Column) -> Column:
    named = F.coalesce(F.array_contains(slot["heads"], phrase["head"]), F.lit(False)) & (
        F.size(F.array_except(slot["modifiers"], phrase["words"])) == 0)
    return (phrase["side"] == slot["side"]) & phrase["prep"].eqNullSafe(slot["prep"]) & (slot["is_target"] | named)


def _pattern_target(pattern: Column) -> Column:
    """The noun phrase in the target's slot that fills no other slot."""
    return F.try_element_at(F.filter("phrases", lambda p: F.exists(
        pattern["slots"], lambda s: s["is_target"] & _meets(p, s)) & ~F.exists(
        pattern["slots"], lambda s: ~s["is_target"] & _meets(p, s))), F.lit(1))["np_id"]


def match_verb_patterns(coded: DataFrame, patterns: DataFrame, synsets: DataFrame) -> DataFrame:
    """Override ``code`` where all slots of a pattern of the verb's class are met.

    A slot asks for a noun phrase before or after the verb, with its
    preposition, head noun and modifiers. Adds ``pattern_id`` and
    ``pattern_np``, the noun phrase that holds the target. The other slots
    are only markers, so ``object_np`` is cleared.
    """
    def met(pattern: Column) -> Column:
        filled = F.forall(pattern["slots"], lambda s: F.exists("phrases", lambda p: _meets(p, s)))
        aimed = F.exists(pattern["slots"], lambda s: s["is_target"])
        return filled & (~aimed | _pattern_target(pattern).isNotNull())

    best = F.try_element_at(F.filter("patterns", met), F.lit(1))
    hit = F.col("_best").isNotNull()
    lex = broadcast_if_small(pattern_lexicon(patterns, synsets), LEXICON_BROADCAST_ROWS)
    return (coded.join(lex, "verb_class", "left").withColumn("_best", best)
            .withColumn("code", F.when(hit, F.col("_best.code")).otherwise(F.col("code")))
            .withColumn("object_np", F.when(~hit, F.col("object_np")))
            .withColumn("pattern_id", F.col("_best.pattern_id"))
            .withColumn("pattern_np", F.when(hit, _pattern_target(F.col("_best"))))
            .drop("_best", "patterns", "phrases"))


# ---------------------------------------------------------------- roles


def _codes(np_id: Column) -> Column:
    return F.coalesce(F.try_element_at(F.col("np_codes"), np_id), F.array().cast("array<string>"))


def _pp_codes(pps: Column, preps: Sequence[str] | None) -> Column:
    chosen = pps if preps is None else F.filter(pps, lambda p: p["prep"].isin(list(preps)))
    with_codes = F.filter(F.transform(chosen, lambda p: _codes(p["np_id"])), lambda c: F.size(c) > 0)
    return F.coalesce(F.try_element_at(with_codes, F.lit(1)), F.array().cast("array<string>"))


def assign_event_roles(coded: DataFrame) -> DataFrame:
    """Source and target codes of each coded clause, which carries its sentence's ``np_codes`` and ``pronouns``.

    Active: the subject acts on the target that a verb pattern found, else on
    the object, else on the first actor of a prepositional phrase. Passive: the source follows BY, FROM or IN; the
    target is the subject, else follows AT, AGAINST, INTO or TOWARDS. A
    clause without a subject takes the subject of its enclosing clause. A
    reflexive pronoun stands for its clause's subject; another pronoun for
    the subject of the enclosing clause.
    """
    own_subject = F.col("own_subject")

    def resolved(np_id: Column) -> Column:
        pronoun = F.try_element_at("pronouns", np_id)
        return (F.when(pronoun.isin(REFLEXIVE_PRONOUNS), _codes(own_subject))
                .when(pronoun.isin(PERSONAL_PRONOUNS), _codes(F.col("outer_subject")))
                .otherwise(_codes(np_id)))

    rows = coded.withColumns({
        "_subject_codes": F.when(F.col("subject_np").isNotNull(), resolved(F.col("subject_np"))).otherwise(_codes(own_subject)),
        "_object_codes": resolved(F.col("object_np"))})
    subject_codes, object_codes = F.col("_subject_codes"), F.col("_object_codes")
    patterned = F.col("pattern_np").isNotNull()
    active_target = (F.when(patterned, resolved(F.col("pattern_np")))
                     .when(F.size(object_codes) > 0, object_codes).otherwise(_pp_codes(F.col("pps"), None)))
    passive_source = _pp_codes(F.col("pps"), PASSIVE_SOURCE_PREPS)
    passive_target = F.when(F.size(subject_codes) > 0, subject_codes).otherwise(
        _pp_codes(F.col("pps"), PASSIVE_TARGET_PREPS))

    def first_pp(preps: Sequence[str] | None) -> Column:
        chosen = F.col("pps") if preps is None else F.filter("pps", lambda p: p["prep"].isin(list(preps)))
        with_codes = F.filter(chosen, lambda p: F.size(_codes(p["np_id"])) > 0)
        return F.try_element_at(with_codes, F.lit(1))["np_id"]

    subject_np = F.coalesce(F.col("subject_np"), own_subject)
    active_target_np = (F.when(patterned, F.col("pattern_np"))
                        .when(F.size(object_codes) > 0, F.col("object_np")).otherwise(first_pp(None)))
    passive_target_np = F.when(F.size(subject_codes) > 0, subject_np).otherwise(first_pp(PASSIVE_TARGET_PREPS))
    return (rows
            .withColumn("sources", F.when(F.col("passive"), passive_source).otherwise(subject_codes))
            .withColumn("targets", F.when(F.col("passive"), passive_target).otherwise(active_target))
            .withColumn("source_np", F.when(F.col("passive"), first_pp(PASSIVE_SOURCE_PREPS)).otherwise(subject_np))
            .withColumn("target_np", F.when(F.col("passive"), passive_target_np).otherwise(active_target_np))
            .drop("np_codes", "pronouns", "own_subject", "outer_subject", "_subject_codes", "_object_codes"))


# ---------------------------------------------------------------- composition


def _rule_key(relation: Column, outer: Column, inner: Column) -> Column:
    return F.concat_ws("|", relation, F.coalesce(outer, F.lit("")), inner)


def compose_nested_events(roles: DataFrame, rules: DataFrame) -> DataFrame:
    """Code each clause within the verbs that govern it, from the innermost outwards.

    ``rules`` has ``relation``, ``outer_code``, ``inner_code`` and ``code``:
    ``not`` negates a code, ``to`` joins a verb to an infinitive ("plan to
    aid") and ``that`` joins it to a clause with its own subject ("said that
    Norland attacked"), whose event then runs from the speaker to that
    clause's source. A combination without a rule codes nothing. Verbs
    without a code leave what they govern as it is, unless negated.

    A clause that governs another one yields an event of its own only when
    it has a target: the inner clause speaks for it.
    """
    known = (rules.groupBy(_rule_key(F.col("relation"), F.col("outer_code"), F.col("inner_code")).alias("key"))
             .agg(F.min("code").alias("code"))
             .agg(F.map_from_entries(F.collect_list(F.struct("key", "code"))).alias("rules")))

    def coded_by(relation: Column, outer: Column, inner: Column) -> Column:
        return F.when(inner.isNotNull(), F.try_element_at(F.col("_rules"), _rule_key(relation, outer, inner)))

    def signed(code: Column, negated: Column) -> Column:
        return F.when(negated, coded_by(F.lit("not"), F.lit(None).cast("string"), code)).otherwise(code)

    has_subject = F.col("subject_np").isNotNull()
    event = F.struct("sources", "targets", "source_np", "target_np")
    clause = F.struct("clause_id", F.struct("parent_clause", "code", "negated", "sources", "source_np",
                                            has_subject.alias("has_subject")))
    sentence = Window.partitionBy(*KEYS)
    rows = (roles.withColumn("_clauses", F.map_from_entries(F.collect_list(clause).over(sentence)))
            .withColumn("_governs", F.array_contains(F.collect_set(F.when(F.col("code").isNotNull(), F.col("parent_clause")))
                                                     .over(sentence), F.col("clause_id")))
            .where(F.col("code").isNotNull() & (~F.col("_governs") | (F.size("targets") > 0)))
            .withColumn("_rules", known.scalar()))
    start = F.struct(F.col("parent_clause").alias("above"), has_subject.alias("has_subject"),
                     signed(F.col("code"), F.col("negated")).alias("code"), event.alias("event"))

    def step(acc: Column, _: Column) -> Column:
        return F.when(acc["above"].isNull(), acc).otherwise(
            let(F.try_element_at(F.col("_clauses"), acc["above"]), lambda outer: governed(acc, outer)))

    def governed(acc: Column, outer: Column) -> Column:
        joined = outer["code"].isNotNull()
        relation = F.when(acc["has_subject"], F.lit("that")).otherwise(F.lit("to"))
        whole = F.when(joined, coded_by(relation, outer["code"], acc["code"])).otherwise(acc["code"])
        reported = F.struct(outer["sources"].alias("sources"), acc["event"]["sources"].alias("targets"),
                            outer["source_np"].alias("source_np"), acc["event"]["source_np"].alias("target_np"))
        return F.when(outer.isNull(), acc).otherwise(F.struct(
            outer["parent_clause"].alias("above"), outer["has_subject"].alias("has_subject"),
            signed(whole, outer["negated"]).alias("code"),
            F.when(joined & acc["has_subject"], reported).otherwise(acc["event"]).alias("event")))

    composed = F.aggregate(F.sequence(F.lit(1), F.size("_clauses")), start, step)
    # Exploded, as any later filter on the code would otherwise compose every clause again.
    return (rows.select("*", F.explode(F.filter(F.array(composed), lambda whole: whole["code"].isNotNull())).alias("_whole"))
            .withColumns({"code": F.col("_whole.code")}
                         | {c: F.col(f"_whole.event.{c}") for c in ("sources", "targets", "source_np", "target_np")})
            .drop("_whole", "_clauses", "_governs", "_rules"))


# ---------------------------------------------------------------- dyads


def emit_event_dyads(composed: DataFrame, require_dyad: bool = True) -> DataFrame:
    """One event per source and target. A cooperation code with several
    sources and no target pairs every source with every other one.

    With ``require_dyad`` an event needs both a source and a target.
    """
    fam = F.substring("code", 1, 2)
    cooperative = (F.size("targets") == 0) & (F.size("sources") > 1) & fam.isin(COOPERATION_FAMILIES)
    among = F.filter(F.flatten(F.transform("sources", lambda s: F.transform(
        "sources", lambda t: F.struct(s.alias("source"), t.alias("target"))))), lambda p: p["source"] != p["target"])
    regular = F.flatten(F.transform(
        F.when(F.size("sources") > 0, F.col("sources")).otherwise(F.array(F.lit(None).cast("string"))),
        lambda s: F.transform(
            F.when(F.size("targets") > 0, F.col("targets")).otherwise(F.array(F.lit(None).cast("string"))),
            lambda t: F.struct(s.alias("source"), t.alias("target")))))
    pairs = F.when(cooperative, among).otherwise(regular)
    rows = composed.select("*", F.explode(pairs).alias("pair")).select(
        "*", F.col("pair.source").alias("source"), F.col("pair.target").alias("target")).drop("pair")
    if require_dyad:
        rows = rows.where(F.col("source").isNotNull() & F.col("target").isNotNull())
    return rows.where(F.col("code").rlike(r"^\d{2,4}$"))


# ---------------------------------------------------------------- pipeline


def clause_roles(parsed: DataFrame, mentions: DataFrame, lex: Mapping[str, DataFrame]) -> DataFrame:
    """Coded clauses of parsed sentences with their sources and targets.

    Clauses are taken from sentences whose noun phrases have their codes, so
    the two never have to be joined again.
    """
    pronouns = F.map_from_entries(F.transform(F.filter("noun_phrases", lambda p: p["pronoun"].isNotNull()),
                                              lambda p: F.struct(p["np_id"], p["pronoun"])))
    # A sentence without an id belongs to no story.
    sentences = noun_phrase_codes(parsed.dropna(subset=KEYS), mentions).withColumn("pronouns", pronouns)
    clauses = clause_rows(sentences, ["story_date", "batch", "np_codes", "pronouns"])
    return assign_event_roles(match_verb_patterns(code_verbs(clauses, lex["verbs"]), lex["patterns"], lex["synsets"]))


def sentence_events(sentences: DataFrame, lex: Mapping[str, DataFrame], lead: int = LEAD,
                    require_dyad: bool = True) -> DataFrame:
    """Events per sentence: ``doc_id, sent_pos, story_date, batch, clause_id, source, target, code``, plus clause details.

    ``lex`` holds the dictionaries ``actors``, ``agents``, ``verbs``,
    ``patterns``, ``synsets``, ``code_rules`` and ``discards``.
    """
    parsed = written_parses(sentences, lex["discards"], lead)
    mentions = tag_actor_mentions(parsed, lex["actors"], lex["agents"])
    return emit_event_dyads(compose_nested_events(clause_roles(parsed, mentions, lex), lex["code_rules"]), require_dyad)


def dedupe_story_events(events: DataFrame, issues: DataFrame | None = None) -> DataFrame:
    """One row per story, date, source, target and code with the sentence ids and issue counts."""
    grouped = events.groupBy("doc_id", "story_date", "source", "target", "code").agg(
        F.array_sort(F.collect_set("sent_pos")).alias("sent_ids"))
    if issues is None:
        return grouped.withColumn("issues", F.create_map().cast("map<string,bigint>"))
    per_event = (events.select("doc_id", "story_date", "source", "target", "code", "sent_pos").distinct()
                 .join(issues, ["doc_id", "sent_pos"])
                 .groupBy("doc_id", "story_date", "source", "target", "code", "issue")
                 .agg(F.sum("n").alias("n"))
                 .groupBy("doc_id", "story_date", "source", "target", "code")
                 .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("issue", "n")))).alias("issues")))
    return (grouped.join(per_event, ["doc_id", "story_date", "source", "target", "code"], "left")
            .withColumn("issues", F.coalesce("issues", F.create_map().cast("map<string,bigint>"))))


# ---------------------------------------------------------------- jobs


DICTIONARIES = ("actors", "agents", "verbs", "patterns", "synsets", "code_rules", "discards", "issues")


def dictionaries(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The dictionary tables that event coding reads."""
    return {name: read_table(spark, tables_dir, name) for name in DICTIONARIES}


def sentence_events_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentence_events(lead_of(spark, tables_dir), dictionaries(spark, tables_dir))


def lead_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead sentences and their parses, written out: discards and parsing both read them."""
    return materialize(sentences_of(spark, tables_dir, LEAD, fields=["sentence", "parse_sentence"]), "lead-sentences")


def parsed_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written_parses(lead_of(spark, tables_dir), read_table(spark, tables_dir, "discards"))


def tag_actor_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_actor_mentions(parsed_of(spark, tables_dir), read_table(spark, tables_dir, "actors"),
                              read_table(spark, tables_dir, "agents"))


def compose_actor_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_of(spark, tables_dir)
    mentions = tag_actor_mentions(parsed, read_table(spark, tables_dir, "actors"),
                                  read_table(spark, tables_dir, "agents"))
    solved = noun_phrase_codes(parsed, mentions)
    # Exploding the bare column would have Spark check its size first, and solve every sentence again for that.
    return solved.select(*KEYS, F.explode(F.map_filter("np_codes", lambda _, codes: F.size(codes) > 0)).alias("np_id", "codes"))


def clause_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clause_table(parsed_of(spark, tables_dir))


def code_verbs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    coded = code_verbs(clause_rows(parsed_of(spark, tables_dir)), read_table(spark, tables_dir, "verbs"))
    return coded.select(*KEYS, "clause_id", "verb", "particle", "passive", "verb_class", "code")


def match_verb_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    coded = code_verbs(clause_rows(parsed_of(spark, tables_dir)), read_table(spark, tables_dir, "verbs"))
    matched = match_verb_patterns(coded, read_table(spark, tables_dir, "patterns"), read_table(spark, tables_dir, "synsets"))
    return matched.select(*KEYS, "clause_id", "verb", "verb_class", "object_head", "pattern_id", "pattern_np", "code")


def _roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = dictionaries(spark, tables_dir)
    parsed = parsed_of(spark, tables_dir)
    return clause_roles(parsed, tag_actor_mentions(parsed, lex["actors"], lex["agents"]), lex)


def resolve_pronouns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    roles = _roles(spark, tables_dir)
    return roles.select(*KEYS, "clause_id", "verb", "subject_np", "object_np", "sources", "targets")


def assign_event_roles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    roles = _roles(spark, tables_dir).where(F.col("code").isNotNull())
    return roles.select(*KEYS, "clause_id", "verb", "passive", "negated", "code", "sources", "targets")


def compose_nested_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    composed = compose_nested_events(_roles(spark, tables_dir), read_table(spark, tables_dir, "code_rules"))
    return composed.select(*KEYS, "clause_id", "verb", "negated", "parent_clause", "code", "sources", "targets")


def emit_event_dyads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = sentence_events_of(spark, tables_dir)
    return events.select(*KEYS, "story_date", "clause_id", "source", "target", "code")


# ---------------------------------------------------------------- issues


def issue_lexicon(issues: DataFrame) -> DataFrame:
    """Issue phrases with their variants: ``(phrase, code, exclude)``.

    Each phrase also matches with its last word in the regular plural and,
    for several words, joined by hyphens. A null code or ``exclude`` marks
    an exclusion phrase, which clears a sentence's issues.
    """
    base = F.upper(F.trim("phrase"))
    words = F.split(base, " ")
    last = F.element_at(words, -1)
    plural_last = (F.when(last.endswith("Y"), F.concat(F.substring(last, F.lit(1), F.length(last) - 1), F.lit("IES")))
                   .when(last.endswith("S"), F.concat(last, F.lit("ES")))
                   .otherwise(F.concat(last, F.lit("S"))))
    plural = F.array_join(F.concat(F.slice(words, 1, F.size(words) - 1), F.array(plural_last)), " ")
    hyphen = F.when(F.size(words) > 1, F.array_join(words, "-"))
    variants = F.array_distinct(F.filter(F.array(base, plural, hyphen), lambda v: v.isNotNull()))
    excluded = F.coalesce(F.col("exclude"), F.lit(False)) | F.col("code").isNull()
    return (issues.select(F.explode(variants).alias("phrase"), F.upper(F.trim("code")).alias("code"),
                          excluded.alias("exclude"))
            .dropDuplicates(["phrase", "code", "exclude"]))


def count_issues(parsed: DataFrame, issues: DataFrame) -> DataFrame:
    """``(doc_id, sent_pos, issue, n)``: topic counts per sentence, shortest match first.

    A sentence holding an exclusion phrase gets no issues.
    """
    lex = issue_lexicon(issues)
    hits = match_all(parsed, KEYS, "tokens", lex, lexicon_cols=["code", "exclude"])
    kept = leftmost_longest(hits, KEYS, rank=["exclude", "phrase"], longest=False)
    cleared = F.max("exclude").over(Window.partitionBy(*KEYS))
    return (kept.withColumn("_cleared", cleared).where(~F.col("_cleared"))
            .groupBy(*KEYS, F.col("code").alias("issue")).agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- story output


def events_by_story(events: DataFrame) -> DataFrame:
    """One row per story with events: its date and the sorted list of its events."""
    item = F.struct("sent_pos", "source", "target", "code")
    return events.groupBy("doc_id", "story_date").agg(F.array_sort(F.collect_list(item)).alias("events"))


def coding_summary(lead: DataFrame, discards: DataFrame, events: DataFrame, coded: DataFrame) -> DataFrame:
    """One row of counts: stories and lead sentences read, story and sentence discards,
    sentences coded, events, and coded sentences that gave no event.

    The inputs are tagged and unioned, then counted in a single aggregate.
    """
    kept = discard_sentences(lead, discards)
    sentence_keys = lead.select(*KEYS)
    story_drops = discard_stories(lead, discards).select("doc_id")
    sentence_drops = (sentence_keys.join(story_drops, "doc_id", "left_anti")
                      .join(kept.select(*KEYS), KEYS, "left_anti"))
    coded_keys = coded.select(*KEYS).distinct()
    silent = coded_keys.join(events.select(*KEYS).distinct(), KEYS, "left_anti")

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "doc_id")

    rows = (tagged(sentence_keys, "sentence")
            .unionByName(tagged(story_drops, "story_discard"))
            .unionByName(tagged(sentence_drops, "sentence_discard"))
            .unionByName(tagged(coded_keys, "coded"))
            .unionByName(tagged(events, "event"))
            .unionByName(tagged(silent, "silent")))

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.lit(1))).cast("bigint")

    return rows.agg(
        F.countDistinct(F.when(F.col("kind") == "sentence", F.col("doc_id"))).cast("bigint").alias("n_stories"),
        n("sentence").alias("n_sentences"), n("story_discard").alias("n_story_discards"),
        n("sentence_discard").alias("n_sentence_discards"), n("coded").alias("n_coded_sentences"),
        n("event").alias("n_events"), n("silent").alias("n_sentences_without_events"))


def event_lines(deduped: DataFrame) -> DataFrame:
    """Tab-separated export fields: date, source, target, code, issues, sentence ids, url, outlet."""
    issues = F.array_join(F.transform(F.map_entries("issues"),
                                      lambda e: F.concat(e["key"], F.lit(","), e["value"].cast("string"))), ";")
    ids = F.array_join(F.transform("sent_ids", lambda i: F.concat(F.col("doc_id"), F.lit("-"), i.cast("string"))),
                       ",")
    return deduped.select(
        F.date_format("story_date", "yyyyMMdd").alias("date"), "source", "target", "code",
        issues.alias("issues"), ids.alias("ids"), F.lit("").alias("url"),
        F.substring_index("doc_id", "_", 1).alias("outlet"))


def write_events_tsv(deduped: DataFrame, path: str) -> None:
    """Write one tab-separated line per deduplicated event; empty fields stay in place."""
    lines = event_lines(deduped)
    lines.select(F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in lines.columns]).alias("value")) \
        .write.mode("overwrite").text(path)


# ---------------------------------------------------------------- evidence


def _span_text(first: Column, last: Column) -> Column:
    return F.when(first.isNotNull(), F.array_join(F.slice("tokens", first, last - first + 1), " "))


def attach_event_evidence(events: DataFrame, parsed: DataFrame, mentions: DataFrame, actors: DataFrame) -> DataFrame:
    """Add the words behind each event: source, target and verb text, and the
    dictionary root names of the actors in the source and target phrases.

    ``events`` carries the noun phrases role assignment took the source and
    target from (``source_np``, ``target_np``), so inherited subjects and
    prepositional targets are shown too."""
    def np_span(np_id: Column) -> Column:
        return F.try_element_at(F.filter("noun_phrases", lambda p: p["np_id"] == np_id), F.lit(1))

    source_np = F.col("source_np")
    target_np = F.col("target_np")
    with_tree = events.join(parsed.select(*KEYS, "noun_phrases", "tokens"), KEYS)
    src, tgt = np_span(source_np), np_span(target_np)
    verb_text = F.concat_ws(" ", F.element_at("tokens", F.col("verb_pos")), F.col("particle"))
    texts = with_tree.select(
        "*", _span_text(src["first_token"], src["last_token"]).alias("source_text"),
        _span_text(tgt["first_token"], tgt["last_token"]).alias("target_text"),
        F.when(F.col("verb_pos").isNotNull(), verb_text).alias("verb_text"),
        source_np.alias("_src_np"), target_np.alias("_tgt_np")).drop("noun_phrases", "tokens")
    roots = (mentions.where(F.col("kind") == "actor")
             .join(actor_lexicon(actors).select("phrase", "entry_no").distinct()
                   .join(actors.select("entry_no", F.upper(F.trim("root")).alias("root")), "entry_no"), "phrase")
             .groupBy(*KEYS, "np_id").agg(F.min_by("root", "start").alias("root")))
    return (texts
            .join(roots.select(*KEYS, F.col("np_id").alias("_src_np"), F.col("root").alias("source_root")),
                  [*KEYS, "_src_np"], "left")
            .join(roots.select(*KEYS, F.col("np_id").alias("_tgt_np"), F.col("root").alias("target_root")),
                  [*KEYS, "_tgt_np"], "left")
            .drop("_src_np", "_tgt_np"))


# ---------------------------------------------------------------- discovery


def unmatched_noun_words(parsed: DataFrame, mentions: DataFrame, event_sentences: DataFrame) -> DataFrame:
    """Words inside noun phrases that no dictionary phrase covers, in sentences that gave an event.

    Returns ``doc_id, sent_pos, np_id, pos, word``.
    """
    words = (parsed.join(event_sentences.select(*KEYS).distinct(), KEYS, "left_semi")
             .select(*KEYS, F.posexplode(F.arrays_zip("tokens", "token_np")).alias("i", "t"))
             .select(*KEYS, (F.col("i") + 1).cast("int").alias("pos"), F.col("t.tokens").alias("word"),
                     F.col("t.token_np").alias("np_id"))
             .where(F.col("np_id").isNotNull()))
    covered = mentions.select(*KEYS, F.explode(F.sequence("start", F.col("start") + F.col("n_tokens") - 1))
                              .alias("pos"))
    return words.join(covered, [*KEYS, "pos"], "left_anti").select(*KEYS, "np_id", "pos", "word")


def event_candidates(unmatched: DataFrame, person_tokens: DataFrame) -> DataFrame:
    """Unmatched noun-phrase words of event sentences that are also person-name tokens of the article."""
    return (unmatched.select("doc_id", F.col("word").alias("name")).distinct()
            .join(person_tokens.select("doc_id", "name"), ["doc_id", "name"], "inner"))


# ---------------------------------------------------------------- heads


def phrase_heads(parsed: DataFrame) -> DataFrame:
    """Head word of each noun, verb and clause phrase.

    A noun phrase's head is its rightmost noun (or pronoun), else the head
    of its rightmost noun phrase; a verb phrase's head is its verb, unless
    the verb is an auxiliary (or missing) before an inner verb phrase, whose
    head it then takes; a clause's head is its first verb phrase's. Phrases are solved deepest first inside the sentence row.
    """
    wanted = F.filter("nodes", lambda n: n["label"].isin("NP", "VP", "S", "SBAR", "SQ", "SINV"))
    order = F.transform(F.array_sort(F.transform(wanted, lambda n: F.struct((-n["depth"]).alias("d"),
                                                                           n["node_id"].alias("id")))),
                        lambda x: x["id"])

    def head_for(acc: Column, n_id: Column) -> Column:
        label = label_of(n_id)
        noun = F.try_element_at(children(n_id, lambda c: c["word"].isNotNull()
                                         & (c["label"].startswith("NN") | c["label"].startswith("PRP"))), F.lit(-1))
        sub_np = F.try_element_at(child_ids(n_id, lambda c: c["label"] == "NP"), F.lit(-1))
        verb = first_child(n_id, lambda c: c["label"].startswith("VB") & c["word"].isNotNull())
        sub_vp = first_child(n_id, lambda c: c["label"] == "VP")["node_id"]
        sub_s = first_child(n_id, lambda c: c["label"].isin("S", "SQ", "SINV"))["node_id"]
        auxiliary = word_upper(verb).isin(AUXILIARY_BE + AUXILIARY_OTHER) | verb.isNull()
        verb_head = F.when(sub_vp.isNotNull() & auxiliary, F.try_element_at(acc, sub_vp)).otherwise(verb["word"])
        head = (F.when(label == "NP", F.coalesce(noun["word"], F.try_element_at(acc, sub_np)))
                .when(label == "VP", verb_head)
                .otherwise(F.coalesce(F.try_element_at(acc, sub_vp), F.try_element_at(acc, sub_s))))
        return F.map_concat(acc, F.create_map(n_id, head))

    heads = F.aggregate(order, F.create_map().cast("map<int,string>"), head_for)
    # The rows are made in one expression: a filter on a column of maps would solve every tree again.
    rows = F.transform(F.map_entries(heads), lambda e: F.struct(
        e["key"].alias("node_id"), label_of(e["key"]).alias("label"), e["value"].alias("head")))
    return parsed.select(*KEYS, F.explode(rows).alias("h")).select(*KEYS, "h.*")


# ---------------------------------------------------------------- jobs over one coding run


def coding_run(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Parse, tag and code the lead sentences once; the stages later jobs reuse are written out."""
    lex = dictionaries(spark, tables_dir)
    lead = lead_of(spark, tables_dir)
    parsed = written_parses(lead, lex["discards"])
    mentions = materialize(tag_actor_mentions(parsed, lex["actors"], lex["agents"]), "mentions")
    events = materialize(emit_event_dyads(compose_nested_events(clause_roles(parsed, mentions, lex), lex["code_rules"])), "events")
    return {"lead": lead, "parsed": parsed, "mentions": mentions, "events": events, **lex}


def _story_events(run: dict[str, DataFrame]) -> DataFrame:
    events = run["events"]
    event_sentences = run["parsed"].join(events.select(*KEYS).distinct(), KEYS, "left_semi")
    return dedupe_story_events(events, count_issues(event_sentences, run["issues"]))


def event_counts_by_month(story_events: DataFrame) -> DataFrame:
    """Deduplicated events per month, source, target and CAMEO root code (the first two digits).

    The usual input of conflict and cooperation time series; a partial
    aggregation, so hot dyads never gather in one task before the shuffle.
    """
    return (story_events
            .groupBy(F.trunc("story_date", "month").alias("month"), "source", "target",
                     F.substring("code", 1, 2).alias("root_code"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("doc_id").alias("n_stories")))


def daily_events(events: DataFrame) -> DataFrame:
    """Equal events of a day, merged over the stories that report them.

    Counts stories and their outlets; an outlet is the part of a story's id
    before the first underscore, or the whole id without one. A story counts
    once, however many of its sentences report the event.
    """
    outlet = F.substring_index("doc_id", "_", 1)
    return events.groupBy("story_date", "source", "target", "code").agg(
        F.countDistinct("doc_id").alias("n_stories"), F.countDistinct(outlet).alias("n_outlets"),
        F.min("doc_id").alias("first_doc_id"))


def daily_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_events(coding_run(spark, tables_dir)["events"])


def event_counts_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_counts_by_month(_story_events(coding_run(spark, tables_dir)))


def code_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _story_events(coding_run(spark, tables_dir))


def dedupe_story_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _story_events(coding_run(spark, tables_dir))


def events_by_story_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_by_story(coding_run(spark, tables_dir)["events"])


def coding_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = coding_run(spark, tables_dir)
    return coding_summary(run["lead"], run["discards"], run["events"], run["parsed"])


def count_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = coding_run(spark, tables_dir)
    event_sentences = run["parsed"].join(run["events"].select(*KEYS).distinct(), KEYS, "left_semi")
    return count_issues(event_sentences, run["issues"])


def write_events_tsv_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    deduped = _story_events(coding_run(spark, tables_dir))
    if output_dir:
        write_events_tsv(deduped, output_dir)
    return event_lines(deduped)


def attach_event_evidence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = coding_run(spark, tables_dir)
    details = run["events"].select(*KEYS, "clause_id", "story_date", "source", "target", "code", "source_np",
                                   "target_np", "verb_pos", "particle")
    evidence = attach_event_evidence(details, run["parsed"], run["mentions"], run["actors"])
    return evidence.select(*KEYS, "clause_id", "story_date", "source", "target", "code", "source_text",
                           "target_text", "verb_text", "source_root", "target_root")


def unmatched_noun_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = coding_run(spark, tables_dir)
    return unmatched_noun_words(run["parsed"], run["mentions"], run["events"])


def discover_actors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from newsdesk.plans.discovery import (
        actor_salience,
        article_person_tokens,
        count_mentions,
        count_top_appearances,
        top_names_per_batch,
    )
    run = coding_run(spark, tables_dir)
    unmatched = unmatched_noun_words(run["parsed"], run["mentions"], run["events"])
    # Names, their counts and the batches all read the sentences.
    sentences = materialize(sentences_of(spark, tables_dir, fields=["sentence", "ner"]), "named-sentences")
    candidates = materialize(event_candidates(unmatched, article_person_tokens(sentences)), "event-candidates")
    scores = materialize(actor_salience(count_mentions(sentences, candidates)), "actor-salience")
    return count_top_appearances(top_names_per_batch(scores))


def verb_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verb_lexicon(read_table(spark, tables_dir, "verbs"))


def issue_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issue_lexicon(read_table(spark, tables_dir, "issues"))


def phrase_heads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrase_heads(coding_sentences(lead_of(spark, tables_dir), read_table(spark, tables_dir, "discards"), parts=TREE_PARTS))
